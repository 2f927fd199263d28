import itertools
import random

from faultline.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def direct_repair(turns):
    """Cheapest edits by a search from the last turn back, for every role that may come before."""
    best = {"": (0, ""), "a": (0, "")}
    pairs = [turns[i : i + 2] for i in range(0, len(turns), 2)]

    def with_inserts(best):
        for _ in range(3):
            options = {role: [] for role in FOLLOWS}
            for role in FOLLOWS:
                if role in best:
                    options[role].append(best[role])
                options[role] += [(best[after][0] + 5, "I" + best[after][1]) for after in FOLLOWS[role] if after != "s" and after in best]
            best = {role: min(found) for role, found in options.items() if found}
        return best

    best = with_inserts(best)
    for role, fault in reversed(pairs):
        now = {}
        for before, follows in FOLLOWS.items():
            options = [(best[before][0] + 2, "D" + best[before][1])] if before in best else []
            for after in follows:
                if after in best and fault not in "bd" and (role == after or after != "s"):
                    options.append((best[after][0] + (role != after) + 5 * (fault == "t"), ("K" if role == after else "R") + best[after][1]))
            if options:
                now[before] = min(options)
        best = with_inserts(now)
    return best[""][1]


def test_edits_are_the_cheapest_and_first_of_equals():
    kinds = [role + fault for role, fault in itertools.product("sua-", "bt-")]
    rng = random.Random(3)
    cases = ["".join(case) for n in range(4) for case in itertools.product(kinds, repeat=n)]
    cases += ["".join(rng.choices(kinds, k=rng.randrange(4, 9))) for _ in range(500)]
    cases += ["".join(rng.choices(["u-", "a-", "u-", "a-", *kinds], k=rng.randrange(30, 150))) for _ in range(20)]
    for turns in cases:
        assert turn_repair.cheapest_repair(turns) == direct_repair(turns), turns


def test_turns_are_repaired_and_reported(spark):
    # Made-up chats for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hi."), (1, 5, "assistant", "and then"),
        (2, None, "user", "A?"), (2, 3, "assistant", "B. \n"), (2, 3, "assistant", "B. \n"), (2, 4, "user", None), (2, 5, None, "C!"),
        (3, 0, "assistant", " \t"),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, at string")
    steps = turn_repair.repair_turns(turns)
    found = {row.conv_id: row for row in turn_repair.repair_reports(steps).collect()}
    assert {key: tuple(row)[1:8] for key, row in found.items()} == {
        1: (2, 0, 0, 1, 1, 3, "KKRD"),
        2: (0, 1, 1, 0, 2, 6, "KKDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
    }
    kept = [(row.role, row.text) for row in steps.where("conv_id = 1 AND edit <> 'D'").orderBy("step").collect()]
    assert kept == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert turn_repair.repair_turns(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_whole(spark):
    rows = [(5, i, "ua"[i % 2], f"{i}.") for i in range(10_000) if i != 7_000]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    report = turn_repair.repair_reports(turn_repair.repair_turns(turns)).first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 6_999 + "D" + "K" * 2_999
