import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shelfline.operators.ordering import number_rows
from tests.conftest import rows_of


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v"))
    order = [F.col("k").desc(), F.col("v").asc()]
    got = number_rows(df.repartition(9), order, "n", start=1)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert rows_of(got.select("k", "v", "n")) == rows_of(want.select("k", "v", "n"))


def read_schema():
    from shelfline import schemas

    return schemas.TABLES["reviews"]
