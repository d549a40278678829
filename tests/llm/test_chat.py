"""Templates that depend on the turns before."""

from clipwatch.llm import chat


def numbered(turns):
    """Numbers the turns and, like many templates, demands that roles alternate."""
    for n, (role, _) in enumerate(turns):
        if role != ("user", "assistant")[n % 2]:
            raise ValueError("roles must alternate")
    return "".join(f"{n}. {role}: {text}\n" for n, (role, text) in enumerate(turns))


def test_templates_see_all_earlier_turns(spark):
    """Made-up turns."""
    turns = [(1, n, ("user", "assistant")[n % 2], f"text {n}") for n in range(21)]
    pieces = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), numbered)
    rows = pieces.orderBy("position").collect()
    whole = numbered([(role, text) for *_, role, text in turns])
    assert "".join(r.piece for r in rows) == whole
    assert all(whole[r.start :].startswith(r.piece) and not r.rewritten for r in rows)
    assert [r.piece[r.loss_start : r.loss_end] for r in rows if r.role == "assistant"] == [f"text {n}" for n in range(1, 21, 2)]


def test_late_changes_to_early_turns_are_detected():
    """The template marks the second turn once there are twelve."""
    locator = chat.TurnLocator(lambda turns: "".join(f"{t}{'*' * (n == 1 and len(turns) > 11)}\n" for n, (_, t) in enumerate(turns)), [])
    assert [n for n in range(15) if locator.add("user", f"turn {n}")[-1]] == [11]


def test_templates_wrongly_declared_turnwise_are_reported():
    """One numbers the turns, one changes the turn before."""
    count = chat.turnwise(lambda turns: "".join(f"{n}. {t}\n" for n, (_, t) in enumerate(turns)))
    last = chat.turnwise(lambda turns: "".join(f"{t}\n" for _, t in turns[:-1]) + f"LAST {turns[-1][1]}\n")
    for template in (count, last):
        locator = chat.TurnLocator(template, ["user"])
        assert [locator.add("user", t)[-1] > 0 for t in ("one", "two", "three")] == [False, True, True]


def test_turnwise_template_joins_to_the_whole_text():
    turns = [("user", "one"), ("assistant", "one"), ("assistant", ""), ("user", "<|turn|>"), ("assistant", "five")]
    locator = chat.TurnLocator(chat.tagged, ["assistant"])
    pieces = [locator.add(*turn) for turn in turns]
    whole = chat.tagged(turns)
    assert "".join(piece for piece, *_ in pieces) == whole
    assert all(whole[start:].startswith(piece) and not rewritten for piece, start, *_, rewritten in pieces)
    assert [piece[a:b] for piece, _, a, b, _ in pieces if b] == ["one", "", "five"]
