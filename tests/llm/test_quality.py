import random
import re

from pyspark.sql import functions as F

from cardrisk.llm.quality import verdict

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def plain_counts(text):
    """Reference: the counts by direct reading."""
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if SPACE.sub("", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 3, "x " * 40, "é ü ## \n\n é ü ## ",
             "\nline\nline\n line\n", "\x0b\x1c\x00 odd \x85 space\r\n"]
    for _ in range(60):
        texts.append("".join(rng.choice("abc") + rng.choice([" ", "  ", "\n", " a b a b "]) for _ in range(rng.randint(1, 120))))
    return texts


def test_counts_equal_direct_reading(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, counts string")
    got = {r.doc_id: tuple(r.v.counts)[:5] for r in df.select("doc_id", verdict(F.col("text")).alias("v")).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(4)
    nouns = [f"{a}{b}{c}" for a in "bdf" for b in "aeiou" for c in ("nt", "rm", "st", "ll")]
    prose = " ".join(f"the {rng.choice(nouns)} of a {rng.choice(nouns)} is in" for _ in range(30))
    rows = [(1, prose), (2, "too short"), (3, "the same line of words again and again\n" * 20),
            (4, " ".join("$%&|" for _ in range(50))), (5, " ".join(rng.choice(nouns) for _ in range(100))), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = df.where(F.size(verdict(F.col("text"))["failed"]) == 0)
    assert [r.doc_id for r in kept.collect()] == [1]
    assert df.limit(0).select(verdict(F.col("text"))).collect() == []


def test_repeated_lines_are_counted_among_lines(spark):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice(["the", "of", "is"]) + f" w{rng.randrange(10**6)}" for _ in range(6))
    few = [line(), "Read more", line(), "Read more", "Read more", line()]
    rows = [(1, "\n".join(f"{line()}\nRead more" for _ in range(20))), (2, "\n\n".join(few)),
            (3, "\n".join([line() for _ in range(20)] + ["Read more"] * 5)), (4, "\n \n".join([line()] + ["Read more"] * 5 + [line()]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    failed = {r.doc_id: r.failed for r in df.select("doc_id", verdict(F.col("text"))["failed"].alias("failed")).collect()}
    assert failed == {1: ["dup_line_share"], 2: [], 3: [], 4: ["dup_line_share"]}
