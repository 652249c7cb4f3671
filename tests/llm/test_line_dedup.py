"""Removal of repeated lines against a plain pass over all windows in order."""

import random

from lodestar.llm.line_dedup import remove_repeated_lines


def plain(docs):
    """docs: {doc_id: text}; the texts without windows that occurred before."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        if text is None:
            out[doc_id] = None
            continue
        lines, covered = text.split("\n"), set()
        for i, size in ((i, size) for size in (1, 2, 3) for i in range(len(lines) - size + 1)):
            window = tuple(lines[i:i + size])
            if len(" ".join(window).split()) > (0 if size == 3 else 50):
                if window in seen:
                    covered |= set(range(i, i + size))
                seen.add(window)
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in covered)
    return out


def test_texts_equal_a_plain_pass(spark):
    rng = random.Random(7)
    docs = {i: "\n".join(rng.choice(["a", "b", "", "c d"]) for _ in range(rng.randrange(1, 14)))
            for i in range(40)}
    long = [" ".join(f"w{rng.randrange(9)}" for _ in range(n)) for n in (25, 26, 50, 51)]
    docs |= {i: "\n".join(rng.choice(["a", "b", "", *long]) for _ in range(rng.randrange(1, 6)))
             for i in range(50, 90)}
    docs |= {40: None, 41: "", 42: "x\n" * 20_000, 43: docs[3]}
    table = spark.createDataFrame([(k, v, 1) for k, v in docs.items()], "doc_id long, text string, places int")
    got = remove_repeated_lines(table).select("row.doc_id", "row.places", "text", "n_lines", "n_removed").collect()
    assert {r.doc_id: r.text for r in got} == plain(docs)
    for r in got:
        assert r.places == 1
        assert r.n_lines == (0 if docs[r.doc_id] is None else docs[r.doc_id].count("\n") + 1)


def test_repeated_rows_and_missing_ids(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(1, text), (1, text), (2, "zero\n" + text), (None, text), (None, "new\nlines\nonly")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.text) for r in remove_repeated_lines(table).collect())
    assert got == [(0, ""), (0, "new\nlines\nonly"), (1, text), (1, text), (2, "zero")]
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_long_passages_of_one_or_two_lines_go(spark):
    line = " ".join(f"w{i}" for i in range(51))
    halves = " ".join(f"a{i}" for i in range(26)) + "\n" + " ".join(f"b{i}" for i in range(25))
    short = " ".join(f"c{i}" for i in range(50))
    rows = [(1, line), (2, halves), (3, short), (4, line), (5, f"new\n{line}\nend"), (6, halves + "\nmore"),
            (7, short), (8, f"x\n{halves}\n{line}\ny")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(table).collect()}
    assert got == {1: (line, 0), 2: (halves, 0), 3: (short, 0), 4: ("", 1), 5: ("new\nend", 1),
                   6: ("more", 2), 7: (short, 0), 8: ("x\ny", 3)}
