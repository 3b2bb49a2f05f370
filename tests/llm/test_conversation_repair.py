import itertools
import re

from rental_close.llm import conversation_repair as repair

WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest_of_all(kinds):
    """Every way to edit a few turns, with up to two turns inserted at each place."""
    def edits(kind):
        yield 3, "D", ""
        if kind[0] != "-":
            more = kind[0] == "+"
            yield from ((more, "K", kind[1:] or "?"), (2 + more, "R", "u"), (2 + more, "R", "a"))

    inserted = [(2 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    choices = [inserted]
    for kind in kinds:
        choices += [list(edits(kind)), inserted]
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in itertools.product(*choices)
               if WELL_FORMED.fullmatch("".join(r for _, _, r in way)))


def test_edits_are_the_cheapest_and_alphabetically_first_ones():
    kinds = ["=s", "=u", "=a", "+u", "+a", "-u", "="]
    for count in range(3):
        for turns in itertools.product(kinds, repeat=count):
            assert repair.cheapest_edits(list(turns)) == cheapest_of_all(turns), turns
    for turns in itertools.product(["=s", "=u", "+a", "-"], repeat=3):
        assert repair.cheapest_edits(list(turns)) == cheapest_of_all(turns), turns


def test_long_conversations_equal_their_parts():
    """Pairs need no edit, so the faults between them cost what each costs alone."""
    kinds = (["=u", "=a"] * 40 + ["=u"] + ["=u", "=a"] * 3 + ["-a"]) * 50
    cost, edits = repair.cheapest_edits(kinds)
    assert cost == 50 * (2 + 3) and edits.count("D") == 50 and edits.count("I") == 50


#: Invented chat turns with a fault of every kind.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "user", "cut off"), (2, None, "assistant", " \t"),
    (3, 1, None, None), (4, 3, "tool", "Sum: 4."), (None, 1, "user", "Lost?"), (None, 2, "assistant", "Yes."),
]
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hello!")]),
    2: (2, 1, 1, 1, 2, 9, "DKDR", [("user", "One."), ("assistant", "cut off")]),
    3: (0, 1, 0, 0, 0, 3, "D", []),
    4: (0, 0, 0, 0, 0, 3, "D", []),
    None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Lost?"), ("assistant", "Yes.")]),
}


def test_faults_are_counted_and_repaired(spark, monkeypatch):
    table = spark.createDataFrame([(*row, "x") for row in TURNS],
                                  "conv_id int, turn int, role string, text string, cost string")
    for size in (1000, 2):
        monkeypatch.setattr(repair, "BATCH_CONVERSATIONS", size)
        out = repair.repair_conversations(table).collect()
        assert len(out) == 5
        for row in out:
            assert (*tuple(row)[1:8], [tuple(t) for t in row["turns"]]) == EXPECTED[row["conv_id"]], row
    summary = repair.summarize_repairs(repair.repair_conversations(table))
    assert summary.columns[-2:] == ["audit", "repaired_sha256"] and summary.count() == 5
    assert repair.repair_conversations(table.where("false")).count() == 0
