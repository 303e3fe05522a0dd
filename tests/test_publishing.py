"""Star schema keys, pseudonyms, and tables whose replacement was stopped.  All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixtures import bronze_frame
from salesmart.operators import pseudonyms
from salesmart.operators.cleaning import clean_transactions
from salesmart.plans import star
from salesmart.sources.tables import SUPERSEDED, STAGED, read_parquet, write_parquet


def test_published_keys_stay_when_lines_are_added(spark, scratch_dir):
    silver = clean_transactions(bronze_frame(spark))
    keys = {"products": ("stock_code", "product_key"), "customers": ("customer_id", "customer_key"), "countries": ("country", "country_key"), "dates": ("sales_date", "date_key")}

    def published():
        tables = {t: spark.read.parquet(f"{scratch_dir}/star/{t}").select(*c).collect() for t, c in keys.items()}
        assert all(len({r[1] for r in rows}) == len(rows) == len({r[0] for r in rows}) for rows in tables.values())
        return {t: dict(map(tuple, rows)) for t, rows in tables.items()}

    write_parquet(silver.where("country = 'UK'"), f"{scratch_dir}/silver")
    star.publish_star_schema(spark, f"{scratch_dir}/silver", f"{scratch_dir}/star")
    first = published()
    write_parquet(silver.union(silver.limit(1).withColumn("invoice_date", F.lit(None).cast("timestamp"))), f"{scratch_dir}/silver")
    sales = star.publish_star_schema(spark, f"{scratch_dir}/silver", f"{scratch_dir}/star")
    second = published()
    assert all(first[t].items() <= second[t].items() and len(second[t]) > len(first[t]) for t in keys)
    assert second["dates"][None] == star.UNDATED
    whole = spark.read.parquet(f"{scratch_dir}/silver").drop("description")
    assert sales.select(*whole.columns).exceptAll(whole).count() == 0 == whole.exceptAll(sales.select(*whole.columns)).count()


def test_pseudonyms_are_one_to_one_and_need_the_secret(spark):
    numbers = spark.range(20_000).select(F.col("id").cast("double").alias("customer_id")).union(
        spark.createDataFrame([(float(2**53 - 1),), (None,), (float("nan"),), (7.0,)], "customer_id double")
    )
    first, again, other = (
        [r[0] for r in pseudonyms.pseudonymised(numbers, secret).collect()] for secret in ("one", "one", "two")
    )
    assert repr(first) == repr(again) and first[:20_001] != other[:20_001]
    assert len(set(first[:20_001])) == 20_001 and all(0 <= x < 2**53 and x == int(x) for x in first[:20_001])
    assert first[20_001] is None and first[20_002] != first[20_002] and first[20_003] == first[7]
    ordered = sum(a < b for a, b in zip(first[:20_000], first[1:20_000]))
    assert 9_000 < ordered < 11_000


@pytest.mark.parametrize("bad", [-1.0, 1.5, float(2**53), float("inf")])
def test_other_values_stop_the_job(spark, bad):
    with pytest.raises(ValueError, match="customer_id"):
        pseudonyms.pseudonymised(spark.createDataFrame([(1.0,), (bad,)], "customer_id double"), "s")


def test_a_replacement_stopped_between_its_steps_is_finished(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    write_parquet(spark.range(3), path)
    write_parquet(spark.range(5), path)
    assert read_parquet(spark, path).count() == 5
    # Stopped while the next version was being written: the table is the old one.
    spark.range(7).write.parquet(f"{path}{STAGED}abc")
    assert read_parquet(spark, path).count() == 5
    # Stopped after the old table had moved away: the next version is whole and takes its place.
    os.rename(path, f"{path}{SUPERSEDED}abc")
    assert read_parquet(spark, path).count() == 7
    write_parquet(spark.range(2), path)
    assert read_parquet(spark, path).count() == 2
