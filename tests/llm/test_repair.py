import hashlib
import heapq
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.llm.repair import ordered_turns, repair, repair_report

SPACE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Reference: complete edit strings in order of cost, then alphabet, until one is sound."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    queue = [(0, "", 0, (), ())]
    while queue:
        cost, audit, at, roles, told = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in roles)):
            break
        if not re.fullmatch("s?(ua)*u?", "".join(r[0] for r in roles)):
            continue
        if len(roles) < len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + (role,), told + (f"{role}:",)))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, told))
            if faults[at] in (None, "truncated"):
                more = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role,), told + (f"{role}:{text}",)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + (new,), told + (f"{new}:{text}",)))
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(told).encode()).hexdigest())


def reports(spark, conversations, portions=None):
    """Reports by conversation; ``portions`` cuts the turns into so many parts."""
    rows = [(i, t, r, x, "other") for i, turns in conversations.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    ids = spark.createDataFrame([(i,) for i in conversations], "id long")
    turns = ordered_turns(df)
    if portions:
        whole = turns.count()
        place = F.row_number().over(Window.orderBy("at")) - 1
        turns = turns.withColumn("portion", F.floor(place * portions / whole).cast("int"))
    return {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}


def made_up(rng, length):
    """Made-up turns with many faults and few distinct texts."""
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    texts = ["", " \n", "Yes.", "No!", "Why? ", "cut", "cut off,", "Good.\n", "é."]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(length)]


def test_equals_trying_all_edits(spark):
    rng = random.Random(11)
    conversations = {i: made_up(rng, rng.randint(0, 6)) for i in range(150)}
    want = {i: plain_repair(turns) for i, turns in conversations.items()}
    assert reports(spark, conversations) == want
    assert reports(spark, conversations, portions=40) == want


def test_long_conversation_across_portions(spark):
    rng = random.Random(12)
    long = [(k, rng.choice(["user", "assistant"]), f"{k}{rng.choice(['.', ''])}") for k in range(3000)]
    whole = reports(spark, {1: long, 2: long[:5]}, portions=1)
    assert reports(spark, {1: long, 2: long[:5]}, portions=23) == whole
    assert len(whole[1][6]) >= 3000


def test_odd_rows(spark):
    conversations = {None: [(None, None, None), (1, "", "a.")], 3: [], 4: [(2, "user", "A."), (2, "user", "A.")],
                     5: [(1 << 40, "assistant", "x." * 100_000)]}
    got = reports(spark, conversations)
    assert got[3] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got[None][5:7] == (8, "DD")
    assert got[4][5:7] == (7, "KDI")
    assert got[5][5:7] == (3, "IK")
    assert reports(spark, {}) == {}


def test_repaired_rows(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello.")], "conv_id long, turn long, role string, text string")
    rows = repair(ordered_turns(df)).orderBy("at", "step").collect()
    assert [(r.edit, r.role, r.text, r.cost) for r in rows] == [("K", "user", "Hi.", 0), ("R", "assistant", "Hello.", 3)]
