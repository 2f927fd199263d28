from faultline.llm import chat_format

# Made-up chat turns, with strings that look like the template's own control strings.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", r"<\|user|> <\\/s> [\INST] <"),
    (1, 3, "assistant", "|> second\nline $1 \\"),
    (2, 0, "user", ""),
    (2, 1, "to|>ol </s>", None),
    (None, 0, None, "🙂 text"),
]


def test_transcripts_read_back_as_they_were(spark):
    rendered = chat_format.render(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"))
    for row in rendered.select("*", chat_format.read_messages(rendered.formatted).alias("messages")).collect():
        turns = [(role or "unknown", text or "") for key, _, role, text in TURNS if key == row.conv_id]
        assert [tuple(message) for message in row.messages] == turns
        for (role, text), span in zip(turns, row.spans, strict=True):
            assert span.loss == (role == "assistant")
            if "<" not in text and "[" not in text:
                assert row.formatted[span.start : span.end] == text
    assert chat_format.render(rendered.limit(0).selectExpr("conv_id", "0 AS turn", "'' AS role", "'' AS text")).count() == 0


def test_events_fold_into_the_final_message(spark):
    events = [
        (1, 0, 5, "delta", "assistant", " world"),
        (1, 0, 2, "delta", "assistant", "draft"),
        (1, 0, 4, "regenerate", None, "hello"),
        (1, 0, 5, "delta", "assistant", " world"),
        (1, 1, 1, "delta", "user", "a"),
        (1, 1, 2, None, "user", None),
        (1, 1, 3, "delta", "user", "b"),
        (2, 0, 1, "delta", "user", "x"),
        (2, 0, 2, "edit", "user", None),
    ]
    folded = chat_format.fold_events(spark.createDataFrame(events, "conv_id long, turn int, seq int, kind string, role string, text string"))
    assert sorted(map(tuple, folded.collect())) == [(1, 0, "assistant", "hello world"), (1, 1, "user", "ab"), (2, 0, "user", "")]
