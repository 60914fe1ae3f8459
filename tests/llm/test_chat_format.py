import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from custodia.llm.chat_format import INSTRUCTION, conversation_digests, format_conversations

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[/TURN]", "\\", "<", "[", "/", "s>", "a", "\n", "é"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), TEXTS), TEXTS), max_size=5))
@settings(max_examples=800, deadline=None)
def test_turns_can_be_read_back(turns):
    segments, _ = INSTRUCTION.segments(turns)
    assert list(INSTRUCTION.read("".join(t for t, _ in segments))) == turns
    assert [INSTRUCTION.unescape(t) for t, loss in segments if loss] == [t for r, t in turns if r == "assistant"]


def test_turn_order():
    def wrong(*roles):
        return INSTRUCTION.segments((r, "x") for r in roles)[1]
    assert wrong("system", "user", "assistant", "user") is None
    assert (wrong("assistant"), wrong("user", "user"), wrong("user", "assistant", "tool"), wrong("system", "assistant")) == (0, 1, 2, 1)


def test_digests(spark):
    """Made-up turns: out of order, with NULLs, repeated rows and an unrelated column."""
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "[INST] é"), (2, 0, None, None), (3, 5, "user", "a"), (3, 5, "user", "a")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, n_turns int")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert [got[k].n_turns for k in (1, 2, 3)] == [2, 1, 2]
    assert got[1].turns_sha256 == hashlib.sha256("user\n[INST] é\nassistant\nyes </s>\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (8, hashlib.sha256(b"yes </s>").hexdigest())
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and got[2].loss_chars == 0
    assert format_conversations(df.limit(0)).count() == 0
