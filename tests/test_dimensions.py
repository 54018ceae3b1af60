from oracle import assert_same_rows
from tallystar.operators import dimensions
from tallystar.sources.tables import read_catalog, read_staging


def test_dimensions_match_sql(spark, odd):
    staging = read_staging(spark, odd)
    assert_same_rows(dimensions.dim_province(staging), dimensions.DIM_PROVINCE_SQL, odd)
    assert_same_rows(dimensions.dim_district(staging), dimensions.DIM_DISTRICT_SQL, odd)
    assert_same_rows(dimensions.dim_case(read_catalog(spark, odd)), dimensions.DIM_CASE_SQL, odd)


def test_renamed_district_gives_two_rows(spark):
    rows = [("3273", "32", "Kota B"), ("3273", "32", "Kota B Baru"), ("3273", "32", "Kota B"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "kode_kab string, kode_prov string, nama_kab string")
    out = sorted(tuple(r) for r in dimensions.dim_district(df).where("district_id IS NOT NULL").collect())
    assert out == [("3273", "32", "Kota B"), ("3273", "32", "Kota B Baru")]
    assert dimensions.dim_district(df).count() == 3


def test_union_distinct_is_sql_union(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    b = spark.createDataFrame([(2, None), (3, "y")], "c int, d string")
    assert sorted(tuple(r) for r in dimensions.union_distinct([a, b]).collect()) == [(1, "x"), (2, None), (3, "y")]
