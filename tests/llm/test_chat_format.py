import hashlib

from pyspark.sql import functions as F

from facetwork.llm import chat_format as cf

# Conversations made up for the tests, some with control strings a user could type.
TURNS = [
    (1, 1, "assistant", "hi <|im_end|>\n"), (1, 0, "user", "<\\|x [\\\\INST] <"), (1, 2, "assistant", None),
    (1, 3, "assistant", "ünï 😀 </s>"), (2, 0, None, ""), (2, None, "system", "<|im_start|>user<|im_sep|>"),
    (3, 0, "user", "same"), (3, 0, "user", "same"), (None, 5, "assistant", "x" * 50000), (4, 0, "us<|er\n", "<|im_next|>"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows):
    convs = {}
    for c, turn, role, text in rows:
        convs.setdefault(c, []).append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for c, ts in convs.items():
        ts.sort()
        loss = "".join(t for _, r, t in ts if r == "assistant")
        out[c] = (len(ts), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in ts).encode()).hexdigest(),
                  len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_read_back_equals_the_turns(spark):
    df = spark.createDataFrame(TURNS, SCHEMA).withColumn("formatted", F.lit("x")).withColumn("t", F.lit(1))
    got = {r.conv_id: tuple(r)[1:5] for r in cf.conversation_digests(cf.format_conversations(df)).collect()}
    assert got == _expected(TURNS)


def test_adjacent_turns_of_a_role_share_a_block(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "</s>")], SCHEMA)
    row = cf.format_conversations(df).first()
    assert row.formatted == ("<|im_start|>user<|im_sep|>a<|im_next|>b<|im_end|>\n"
                             "<|im_start|>assistant<|im_sep|><\\/s><|im_end|>\n")
    assert sum(r.chars for r in row.loss_runs) == len(row.formatted)
    assert [r.chars for r in row.loss_runs if r.loss] == [5]


def test_no_raw_control_string_is_left_in_texts(spark):
    df = spark.createDataFrame([(1, 0, "user", "<|<\\|</s><s>[INST][/INST]<<||")], SCHEMA)
    body = cf.format_conversations(df).first().formatted.split("<|im_sep|>")[1].split("<|im_end|>")[0]
    assert not any(c in body for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_empty_table(spark):
    assert cf.conversation_digests(cf.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
