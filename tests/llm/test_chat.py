import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm import chat

# Made-up texts, many of them built from the template's own control strings.
PIECES = st.lists(st.sampled_from(["\\", "<turn ", '"user">\n', "</turn>", "\n", "</turn>\n", "a", "é", '<turn "x">\n', " "])).map("".join)
ROLES = st.one_of(st.none(), st.text(), st.sampled_from(["user", "assistant", 'a">\n']))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ROLES, PIECES)))
def test_every_conversation_is_read_back(turns):
    text = "".join(chat.render(r, t) for r, t in turns)
    assert [(r, t) for r, t, _, _ in chat.parse(text)] == turns


def test_only_conflicting_texts_are_escaped():
    assert chat.render("user", "a \\ b < turn") == '<turn "user">\na \\ b < turn\n</turn>\n'
    assert chat.render("user", "x </turn> y") == '<turn "user">\nx \\</turn> y\n</turn>\n'


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "assistant", "x"),
            (1, 2, "assistant", "\\<turn é")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(table)).collect()}
    assert set(got) == {1, 2, None}
    want = "user\na\nassistant\nb </turn>\nassistant\n\\<turn é\n"
    assert got[1].turns_sha256 == hashlib.sha256(want.encode()).hexdigest() and got[1].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256("b </turn>\\<turn é".encode()).hexdigest() and got[1].loss_chars == 17
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and got[2].loss_chars == 0
    assert chat.digest_conversations(chat.format_turns(table.limit(0))).count() == 0
