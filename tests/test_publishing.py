from datetime import date

import pyarrow.dataset as ds
import pytest

from claimloom.plans.publishing import catalog_publish, register_published
from tests.support import add_input_files, get_physical_plan, collect_sorted_rows


def test_year_partitions_are_published_pruned_replaced_and_reregistered(
    spark, tmp_path
):
    def publish(name, *years):
        lines = [{"dispensing_date": year and date(year, 5, 1)} for year in years]
        tables = {"pharmacy_claim": lines, "medical_claim": [], "terminology": []}
        input_dir = add_input_files(tmp_path / name, tables)
        report = catalog_publish(spark, input_dir, f"{tmp_path}/my out", prefix="site_")
        return collect_sorted_rows(report, "service_year", "row_count")

    assert publish("first", 2021, 2022, 2022, None) == [(None, 1), (2021, 1), (2022, 2)]
    (release_dir,) = (tmp_path / "my out/site_core/pharmacy_claim").iterdir()
    arrow_dataset = ds.dataset(release_dir, partitioning="hive")
    assert arrow_dataset.count_rows(ds.field("service_year") == 2022) == 2

    # Corrupt the 2021 files to verify partition pruning: reading 2022 must not open them.
    for file in (release_dir / "service_year=2021").glob("*.parquet"):
        file.write_text("not Parquet")
    year_df = (
        spark.newSession()
        .table("site_core.pharmacy_claim")
        .filter("service_year = 2022")
    )
    assert year_df.count() == 2
    assert "PartitionFilters: [isnotnull(service_year" in get_physical_plan(year_df)

    assert publish("second", 2022) == [(2022, 1)]
    spark.sql("DROP TABLE site_core.pharmacy_claim")
    register_published(spark, f"{tmp_path}/my out", "site_")
    assert collect_sorted_rows(
        spark.table("site_core.pharmacy_claim"), "service_year"
    ) == [(2022,)]

    spark.sql("DROP TABLE site_core.encounter")
    spark.sql("CREATE VIEW site_core.encounter AS SELECT 1")
    with pytest.raises(ValueError, match="choose another prefix"):
        register_published(spark, f"{tmp_path}/my out", "site_")
