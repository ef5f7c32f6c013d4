"""Jobs over small tables made up for these tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pacecurve.plans import checks, counts, progress, published, report
from pacecurve.session import fresh_dir
from pacecurve.sources.published import split_fields
from pacecurve.sources.wide import day_columns, long_counts

D = lambda day, month=3: date(2020, month, day)
SHARES = "people_vaccinated_per_hundred double, people_fully_vaccinated_per_hundred double, total_boosters_per_hundred double"


def wide(spark, rows, days=14):
    names = ", ".join(f"d_3_{i + 1}_20 bigint" for i in range(days))
    return spark.createDataFrame([(p, c, 0.0, 0.0, *cells) for p, c, cells in rows],
                                 f"province_state string, country_region string, lat double, lon double, {names}")


@pytest.fixture(scope="module")
def folder(spark):
    """Two counted countries, A and B, one that only the counts know, and C, which has none."""
    root = fresh_dir(spark, "worked-cases")
    up = lambda step: [step * i for i in range(1, 15)]
    falling = [0, 0, 5, 5, 3, None, 0] + [8] * 7
    tables = {
        "confirmed_wide": wide(spark, [("p1", "A", up(10)), (None, "B", up(5)), ("p2", "Z", falling), ("p3", "Z", [None] * 14)]),
        "deaths_wide": wide(spark, [("p1", "A", up(1)), (None, "B", [0] * 14), ("p2", "Z", [0] * 14)]),
        "vax_progress": spark.createDataFrame(
            [("A", "AAA", D(i), 10.0 * i, 5.0 * i, None) for i in (1, *range(1, 9))]
            + [("B", None, D(1), 5.0, None, None), ("B", None, D(11), 4.0, None, None)]
            + [("C", "CCC", D(1), 10.0, None, None), ("C", "CCC", D(2), 12.0, None, None), ("C", "CCC", D(30), 60.0, 101.0, None)],
            f"location string, iso_code string, date date, {SHARES}"),
        "vax_locations": spark.createDataFrame([("A", "AAA", "X, Y"), ("B", None, "Y"), ("B", None, "Y")],
                                               "location string, iso_code string, vaccines string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


WORKED = {
    checks.progress_repeated_rows: [("A", D(1), 2, 1)],
    checks.progress_null_profile: [("A", 8, 0, 0, D(1), D(8)), ("B", 2, 0, 2, D(1), D(11)), ("C", 3, 0, 2, D(1), D(30))],
    checks.coverage_out_of_range: [("C", D(30), "full", 101.0)],
    checks.coverage_revisions: [("B", D(11), 4.0, 5.0, 1.0)],
    checks.reporting_gaps: [("A", 8, 1, D(1)), ("B", 2, 10, D(1)), ("C", 3, 28, D(2))],
    checks.count_revisions: [("cases", "Z", "p2", 2, 3)],
    checks.count_inner_gaps: [("cases", "A", "p1", D(1), 0), ("cases", "B", None, D(1), 0), ("cases", "Z", "p2", D(3), 2),
                              ("deaths", "A", "p1", D(1), 0)],
    counts.peak_week: [("A", "cases", 2, 70, 2), ("A", "deaths", 2, 7, 2), ("B", "cases", 2, 35, 2),
                       ("World", "cases", 2, 105, 2), ("World", "deaths", 2, 7, 2)],
    counts.weekly_death_ratio: [("A", 1, 60, 6, 0.1), ("A", 2, 70, 7, 0.1), ("World", 1, 90, 6, 0.066667), ("World", 2, 105, 7, 0.066667)],
    counts.world_curve_gap: [("cases", 1, 90, 90, 0), ("cases", 2, 105, 105, 0), ("deaths", 1, 6, 6, 0), ("deaths", 2, 7, 7, 0)],
    counts.top_entities_by_cases: [("A", 140, 1), ("B", 70, 2)],
    counts.province_case_share: [("A", "p1", 140, 1.0), ("B", None, 70, 1.0), ("Z", "p2", 8, 1.0), ("Z", "p3", 0, 0.0)],
    counts.death_ratio_by_coverage: [(0, 13, 65, 0, 0.0), (80, 7, 70, 7, 0.1), *((b, 1, 10, 1, 0.1) for b in range(20, 80, 10))],
    progress.coverage_milestones: [("A", "first", 50, D(5)), ("A", "first", 70, D(7)), ("C", "first", 50, D(30)),
                                   ("C", "full", 50, D(30)), ("C", "full", 70, D(30))],
    progress.dose_gap_latest: [("A", D(8), 80.0, D(8), 40.0, 40.0), ("C", D(30), 60.0, D(30), 101.0, -41.0)],
    progress.vaccine_product_usage: [("X", 1, 80.0), ("Y", 2, 42.0)],
    progress.projected_completion_date: [("A", D(8), 0.285714, D(10)), ("C", D(30), 0.228571, D(1, 4))],
    progress.forecast_accuracy: [("C", 1, 8.0, 8.0)],
}


@pytest.mark.parametrize("job", WORKED, ids=lambda job: job.__name__)
def test_worked_case(spark, folder, job):
    assert rows(job(spark, folder)) == sorted(WORKED[job], key=str)


def test_daily_counts_skip_days_without_a_day_before(spark, folder):
    new = {r["date"].day: r["new"] for r in counts.country_daily_new_cases(spark, folder).where("country = 'Z' AND series = 'cases'").collect()}
    assert new == {2: 0, 3: 5, 4: 0, 5: -2, 8: 8, **dict.fromkeys(range(9, 15), 0)}
    average = counts.seven_day_average_cases(spark, folder).where(f"country = 'Z' AND series = 'cases' AND date = DATE'{D(8)}'").first()
    assert (average["avg7"], average["days"]) == (pytest.approx(11 / 5), 5)


def test_paired_snapshots_meet_on_one_day(spark, folder):
    found = {r["location"]: (r["vaccines"], r["first_pct"], r["full_pct"], r["full_weekly_rate"])
             for r in progress.paired_snapshots(spark, folder).collect()}
    assert found == {"A": ("X, Y", 80.0, 40.0, 35.0), "B": ("Y", 4.0, None, None), "C": (None, 60.0, 101.0, None)}


def test_only_the_confirmed_feed_is_read_for_the_top_entities(spark, folder):
    plan = counts.top_entities_by_cases(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "d_3_1_20" in plan and not any("deaths_wide" in f for f in counts.top_entities_by_cases(spark, folder).inputFiles())


def test_approximate_jobs_stay_within_their_bounds(spark):
    root, n = fresh_dir(spark, "approximate"), 400
    names = [f"E{i:03}" for i in range(1, n + 1)]
    # entity i reports i new cases a day; one country has 3000 provinces, one 99
    sizes = [(None, e, [(i + 1) * d for d in range(1, 8)]) for i, e in enumerate(names)]
    many = [(f"m{i}", "Many", [0] * 7) for i in range(3000)] + [(f"f{i % 99}", "Few", [0] * 7) for i in range(150)]
    wide(spark, sizes + many, 7).write.parquet(f"{root}/confirmed_wide.parquet")
    wide(spark, sizes[:1], 7).write.parquet(f"{root}/deaths_wide.parquet")
    spark.createDataFrame([(e, e, D(1), 1.0, None, None) for e in names], f"location string, iso_code string, date date, {SHARES}") \
        .write.parquet(f"{root}/vax_progress.parquet")
    week = counts.weekly_totals_quantiles_approx(spark, root).where("series = 'cases'").collect()
    assert [(r["week_index"], r["entities"]) for r in week] == [(1, n)]
    for value, rank in ((week[0]["p50"], n / 2), (week[0]["p90"], 0.9 * n)):
        assert value % 6 == 0 and abs(value / 6 - rank) <= 0.01 * n
    found = {r["country"]: (r["provinces"], r["rows"]) for r in counts.provinces_per_country_approx(spark, root).collect()}
    assert found["Few"] == (99, 150) and found["Many"][1] == 3000 and abs(found["Many"][0] - 3000) <= 150


PROGRESS_FILE = """location,iso_code,date,people_vaccinated,people_vaccinated_per_hundred
"Coast, North",NCO,2021-01-02, 1204 ,5.5
A,NA,2021-02-30,"1,204",--
 B ,,2021-01-03,-7,
,X,2021-01-03,1,1
"""
OLDER_FILE = "date,location,people_vaccinated_per_hundred\n2021-01-02,A,7\n2021-01-02,A,7\n"
COUNT_FILE = "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\np,A,1.5,x,3,n/a\nNA,B,,,1,2\n"


@pytest.fixture(scope="module")
def publication(spark):
    return spark.createDataFrame([("a.csv", "progress", PROGRESS_FILE), ("b.csv", "progress", OLDER_FILE),
                                  ("c.csv", "confirmed", COUNT_FILE)], "file string, feed string, content string")


def test_published_lines_are_typed_by_header(publication):
    found = rows(published.published_progress(publication).select("location", "iso_code", "date", "people_vaccinated",
                                                                  "people_vaccinated_per_hundred", "total_boosters"))
    day = lambda d: date(2021, 1, d)
    assert found == sorted([("Coast, North", "NCO", day(2), 1204, 5.5, None), ("A", None, None, None, None, None),
                            ("B", None, day(3), -7, None, None), (None, "X", day(3), 1, 1.0, None),
                            ("A", None, day(2), None, 7.0, None), ("A", None, day(2), None, 7.0, None)], key=str)


def test_quoted_fields_may_be_of_any_length(spark):
    """A made-up note of a megabyte, with quotes and commas in it."""
    note = 'a ""b"", ' * 120_000
    line = spark.createDataFrame([(f'A,"{note}",5,"x""y"',)], "line string")
    assert line.select(split_fields(F.col("line"))).first()[0] == ["A", note.replace('""', '"'), "5", 'x"y']


def test_provinces_under_both_spellings_of_a_country_are_added(spark):
    """Made-up lines: a copy under one spelling counts once, the other spelling's line is another one."""
    content = "Province/State,Country/Region,Lat,Long,1/22/20\nNA,UV,,,5\nNA,UV,,,5\nNA,United Veranthia,,,7\n"
    files = spark.createDataFrame([("c", "confirmed", content)], "file string, feed string, content string")
    entities = spark.createDataFrame([("United Veranthia",)], "location string")
    assert sorted(r["cumulative"] for r in published.published_counts(files, entities).collect()) == [5, 7]


def test_lines_with_and_without_quotes_split_alike(spark):
    lines = spark.createDataFrame([(" a ,,b c ,",), ("",), (",",), ('"a" ,, b c,""',), (None,)], "line string")
    assert [r[0] for r in lines.select(split_fields(F.col("line"))).collect()] == [
        ["a", "", "b c", ""], [""], ["", ""], ["a", "", "b c", ""], None]


def test_odd_count_files_keep_their_readable_cells(spark):
    """Made-up file: an impossible day, a short and a long line, unreadable cells, line ends with carriage returns."""
    content = "Country/Region,2/30/20,Province/State,1/22/20,1/23/20\r\nA,9,p,1\r\nA,9,q, 2 ,3,4\r\nA,9,r,x,\r\nNA,9,s,7,8\r\n"
    files = spark.createDataFrame([("c", "confirmed", content), ("d", "deaths", None)], "file string, feed string, content string")
    counts = published.published_counts(files, spark.createDataFrame([("A",)], "location string"))
    first, second = date(2020, 1, 22), date(2020, 1, 23)
    assert rows(counts) == sorted([("A", "cases", first, 1), ("A", "cases", second, None), ("A", "cases", first, 2), ("A", "cases", second, 3),
                                   ("A", "cases", first, None), ("A", "cases", second, None)], key=str)


def test_day_headers_are_read_before_lines_become_rows(spark, publication):
    counts = published.published_counts(publication, spark.createDataFrame([("A",)], "location string")).where("series = 'cases'")
    assert rows(counts) == [("A", "cases", date(2020, 1, 22), 3), ("A", "cases", date(2020, 1, 23), None)]
    above, _, below = counts._jdf.queryExecution().optimizedPlan().toString().partition("posexplode")
    assert "format_string" in below and "format_string" not in above


def test_unreadable_cells_have_their_place(publication):
    assert rows(published.all_unreadable_cells(publication)) == [
        ("a.csv", 3, "date", "2021-02-30"), ("a.csv", 3, "people_vaccinated", "1,204"),
        ("a.csv", 3, "people_vaccinated_per_hundred", "--"), ("c.csv", 2, "1/23/20", "n/a"), ("c.csv", 2, "Long", "x")]


def test_publication_changes(spark, publication):
    root = fresh_dir(spark, "changes")
    publication.write.parquet(f"{root}/published_files.parquet")
    day = date(2021, 1, 2)
    spark.createDataFrame([("A", "AAA", day, 7.0, 1.0, None), ("Coast, North", "NCO", day, 5.5, None, None), ("Gone", "G", day, 1.0, None, None)],
                          f"location string, iso_code string, date date, {SHARES}").write.parquet(f"{root}/vax_progress.parquet")
    assert rows(published.publication_changes(spark, root)) == [
        ("A", day, "revised", 7.0, 7.0, 1.0, None), ("B", date(2021, 1, 3), "added", None, None, None, None),
        ("Gone", day, "withdrawn", 1.0, None, None, None)]


def test_files_and_tables_give_the_same_report(spark, sf_dir):
    """Publish the stored tables as CSV text and build the report from that."""
    root = fresh_dir(spark, "same-report")
    text = lambda c: F.coalesce(F.when(F.col(f"`{c}`").cast("string").contains(","), F.concat(F.lit('"'), F.col(f"`{c}`"), F.lit('"')))
                                .otherwise(F.col(f"`{c}`").cast("string")), F.lit("NA"))
    header = lambda c: "/".join(c.split("_")[1:]) if c.startswith("d_") else {
        "province_state": "Province/State", "country_region": "Country/Region", "lat": "Lat", "lon": "Long"}.get(c, c)
    parts = []
    for feed, table, sep in (("progress", "vax_progress", ","), ("confirmed", "confirmed_wide", ","), ("deaths", "deaths_wide", ","),
                             ("dictionary", "label_translations", ";")):
        df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        lines = df.select(F.concat_ws(sep, *map(text, df.columns)).alias("line"))
        parts.append(lines.agg(F.concat(F.lit(sep.join(map(header, df.columns)) + "\n"), F.array_join(F.collect_list("line"), "\n"), F.lit("\n"))
                               .alias("content")).select(F.lit(feed).alias("file"), F.lit(feed).alias("feed"), "content"))
    files = parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])
    codes = spark.read.parquet(f"{sf_dir}/country_codes.parquet")
    got = published.publish_from_files(files, codes, root).collect()
    assert got and got == report.progress_report(spark, sf_dir).collect()
    assert spark.read.parquet(f"{root}/unreadable").count() == spark.read.parquet(f"{root}/quarantine").count() == 0


@pytest.mark.parametrize("column", ["weekly_rate", "weeks_to_target"])
def test_stored_report_keeps_the_chosen_order(spark, sf_dir, column):
    stored = report.publish_report(spark, sf_dir, fresh_dir(spark, "sorted-report"), sort_by=column).collect()
    values = [r[column] for r in stored]
    assert len(values) > 2 and values == sorted(values, reverse=True)


def test_counts_of_a_feed_with_headers_as_published(spark):
    feed = spark.createDataFrame([("p", "A", 1, 2)], "province_state string, country_region string, `1/23/20` long, `1/22/20` long")
    assert rows(long_counts(spark, {"cases": feed}, pattern=published.DAY_HEADER)) == [
        ("cases", "p", "A", date(2020, 1, 22), 2), ("cases", "p", "A", date(2020, 1, 23), 1)]


def test_day_columns_of_another_naming(spark):
    feed = spark.createDataFrame([("p", "A", 1, 2)], "`Province/State` string, `Country/Region` string, `1/23/20` long, `1/22/20` long")
    days, rejected = day_columns(spark, feed, ["Province/State", "Country/Region"], published.DAY_HEADER)
    assert days == [("1/22/20", date(2020, 1, 22)), ("1/23/20", date(2020, 1, 23))] and rejected == []
