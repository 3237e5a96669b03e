from pyspark.sql import functions as F

from cardrisk.operators import star
from cardrisk.sources import read_staged


def test_repeats_and_conflicts_need_one_shuffle(spark, sf0001):
    rows = star.collapse_repeats(read_staged(spark, sf0001))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows.where("versions > 1").count() == rows.groupBy("trans_num").count().where("count > 1").agg(F.sum("count")).first()[0]
