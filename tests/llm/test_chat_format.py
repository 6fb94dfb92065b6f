import numpy as np

from scanledger.llm.chat_format import NONE, SYMBOLS, Model, _lines, format_chats, learn, observe


def test_recovers_turns(spark):
    # Made-up transcripts: usual markers, a missing marker, other styles and empty rows.
    rows = [
        ("1", "User: Where is it?\nAssistant: On the shelf.\nThe upper one.\nUser: Thanks"), ("2", "Q: one?\nA: two\nQ: three?\nA: four"),
        ("3", "[system]: be kind\n[human]: hi\n[ai]: hello"), ("4", None), ("5", " \n"), (None, "User: x"), ("1", "User: x"),
    ]
    frame = spark.createDataFrame(rows, "id string, transcript string").selectExpr("*", "1 as turns", "2 as chat")
    got = {(r.id, tuple((t.role, t.text) for t in r.turns)) for r in format_chats(frame).collect()}
    u, a = "user", "assistant"
    assert got == {
        ("1", ((u, "Where is it?"), (a, "On the shelf.\nThe upper one."), (u, "Thanks"))), ("2", ((u, "one?"), (a, "two"), (u, "three?"), (a, "four"))),
        ("3", (("system", "be kind"), (u, "hi"), (a, "hello"))), ("4", ()), ("5", ()), (None, ((u, "x"),)), ("1", ((u, "x"),)),
    }
    assert format_chats(frame.limit(0)).count() == 0


def test_any_role_may_speak_next(spark):
    # Made-up transcripts: repeated speakers and late system turns, among many in which the speakers take turns.
    odd = [
        (("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "d?")), (("user", "a?"), ("assistant", "b"), ("system", "be brief"), ("user", "c")),
        (("system", "one"), ("system", "two?"), ("user", "x " * 60 + "y"), ("user", "z"), ("system", "w?")),
    ]
    usual = [(("user", f"{i}?"), ("assistant", f"{i}\nmore")) * 4 for i in range(400)]
    rows = [(str(i), "\n".join(f"{role.title()}: {text}" for role, text in turns)) for i, turns in enumerate(odd + usual)]
    got = {r.id: tuple((t.role, t.text) for t in r.turns) for r in format_chats(spark.createDataFrame(rows, "id string, transcript string")).collect()}
    assert got == {str(i): turns for i, turns in enumerate(odd + usual)}


def test_learns_from_every_transcript(spark):
    # Made-up transcripts: one style in most of them, another in a few.
    texts = ["User: a?\nAssistant: b"] * 900 + [f"Q: {'x' * i}\nand\nA: c?" for i in range(60, 100)] + [None, ""]
    want = Model()
    for _ in range(3):
        emit, move = np.zeros((6, SYMBOLS)), np.zeros((6, 6))
        for symbols in ([observe(line)[0] for line in _lines(t)] for t in texts if t):
            path = want.decode(symbols)
            np.add.at(emit, (path, symbols), 1)
            np.add.at(move, (path[:-1], path[1:]), 1)
        want.adapt(emit, move)
    got = learn(spark.createDataFrame([(t,) for t in texts], "transcript string"))
    assert np.allclose(got.emit, want.emit) and np.allclose(got.move, want.move)
    assert got.emit[3, NONE * 4] > Model().emit[3, NONE * 4]
