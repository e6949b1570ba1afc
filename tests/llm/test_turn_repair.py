import hashlib
import random
from functools import lru_cache

from strata.llm import turn_repair
from strata.llm.turn_repair import least_edits

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Tries every edit of (role initial, fault) turns; of the cheapest, the least string."""
    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            found.append((2, "I", best(i, NEXT[last], inserted + 1)))
        if i < len(turns):
            role, fault = turns[i]
            found.append((3, "D", best(i + 1, last, 0)))
            if fault != "bad":
                extra = int(fault == "cut")
                found.append((2 + extra, "R", best(i + 1, NEXT[last], 0)))
                if role == NEXT[last] or (role, last) == ("s", ""):
                    found.append((extra, "K", best(i + 1, role, 0)))
        return min((f[0] + f[2][0], f[1] + f[2][1]) if len(f) > 2 else f for f in found) if found else (10 ** 9, "")
    return best(0, "", 0)


def _symbol(role: str, fault: str) -> int:
    return 8 if fault == "bad" else 2 * "?sua".index(role) + (fault == "cut")


def test_edits_equal_brute_force():
    rng = random.Random(7)
    for size in [0, 1, 2, 3, 4, 5, 8, 13] * 150:
        turns = [(rng.choice("?suauaua"), rng.choice(["", "", "", "cut", "bad"])) for _ in range(size)]
        assert least_edits(bytes(_symbol(*t) for t in turns)) == _cheapest(turns), turns


def _expected(rows: list[tuple]) -> tuple:
    """Findings and repaired lines of one conversation, straight from the definition."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, faults, turns = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] and role[:1] in "sua" else "?"
        turns.append((initial, {"": "", "truncated": "cut"}.get(fault, "bad")))
    cost, audit = _cheapest(turns)
    lines, left, last = [], list(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else left.pop(0)[1:]
        if edit != "D":
            if edit != "K":
                role = {"u": "user", "a": "assistant"}[NEXT[last]]
            lines.append(f"{role}:{text}")
            last = role[0]
    numbers = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations(spark):
    rng = random.Random(8)
    # Made up for the test: short chat turns with every fault, ties and missing values.
    texts = ["Yes.", "No!", "Why", "", " \n", "Is it? ", "été.", None]
    rows = [(rng.choice([None, 1, 2, 3, 4, 5, 6, 7]), rng.choice([None, *range(9)]),
             rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
            for _ in range(120)]
    rows += [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}. " + "x" * 30_000 + ".") for i in range(150)]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "c bigint, n int, role string, text string, hash string, part int")
    others = spark.createDataFrame([(1,), (100,)], "c bigint")
    repaired = turn_repair.repair_conversations(turns, others, conversation="c", turn="n")
    found = {r[0]: tuple(r)[1:] for r in turn_repair.digest_repairs(repaired).collect()}
    by_conversation: dict = {100: []}
    for c, n, role, text in rows:
        by_conversation.setdefault(c, []).append((n, role or "", text or ""))
    assert found == {c: _expected(own) for c, own in by_conversation.items()}
    assert found[9][5:7] == (0, "K" * 150)
    assert turn_repair.digest_repairs(turn_repair.repair_conversations(turns.limit(0), conversation="c", turn="n")).count() == 0
