"""CLI tests for batch job output and input validation.

All input lines, including the malformed ones, are synthetic.
"""

import json
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

from tests.awkward import write_table
from tests.support import timestamp_at, collect_sorted
from trailmesh.cli import main
from trailmesh.jobs import extracts, maps
from trailmesh.sources import csv, schemas, text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def write(tmp_path):
    def write_file(*lines, name="input.csv"):
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        return tmp_path / name

    return write_file


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def run(*args):
    main([str(arg) for arg in args])


def read_output_lines(output_dir: Path) -> list[str]:
    return (
        b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def test_pois_in_region_includes_boundary_and_overwrites_on_rerun(write, out):
    pois = write(
        "4000000001,amenity=restaurant,-339220.0,4444725.0\r",
        '2,"name=a \\"b\\",amenity=restaurant",-309375.0,4478070.0,extra',
        "3,amenity=restaurant,-309374.5,4460000.0",
        "4,amenity=Restaurant,-320000.0,4460000.0",
        "node5, disused:amenity=restaurant ,-320000.0,4460000.0",
        "6,,-320000.0,4460000.0",
    )
    run("pois-in-region", pois, out)
    assert read_output_lines(out) == [
        ", disused:amenity=restaurant ,-320000.0,4460000.0",
        '2,"name=a \\"b\\",amenity=restaurant",-309375.0,4478070.0',
        "4000000001,amenity=restaurant,-339220.0,4444725.0",
    ]
    run("pois-in-region", pois, out, "--tag", "=Rest", "--region=-330000,0,0,5000000")
    assert read_output_lines(out) == ["4,amenity=Restaurant,-320000.0,4460000.0"]


def test_hourly_visitors_averages_nonempty_weekday_hours_and_rounds_half_up(write, out):
    fixes = write(
        "1,1,-322357,4463408,2009-02-02 08:00:00",
        "1,1,-322350,4463408,2009-02-02 08:10:00",
        "2,1,-320357,4463408,2009-02-02 08:20:00\r",
        "3,1,-322357,4463408,2009-02-02 08:59:59",
        "4,1,-322357,4463408,2009-02-04 08:00:00",
        "5,1,-322357,4463408,2009-02-04 08:00:00",
        "6,2,-322357,4463408,2009-02-07 09:00:00",
        "7,2,-320557,4465208,2009-02-03 10:00:00",
        '"n/a,2,-322357,4463408,2009-02-03 23:00:00',
    )
    run("hourly-visitors", fixes, out)
    assert read_output_lines(out) == ["08,3", "23,0"]


def test_segment_on_midline_counts_in_both_quadrants(write, out):
    fixes = write(
        "5,1,-324297.5,4470000,2009-02-02 08:00:00",
        "5,1,-400000,4470000,2009-02-02 08:30:00",
        "5,1,-324297.5,4471000,2009-02-02 09:00:00",
        "3,1,-330000,4470000,2009-02-02 23:59:00",
        "3,1,-330001,4470000,2009-02-03 00:01:00",
    )
    run("quadrant-transitions", fixes, out)
    assert read_output_lines(out) == [
        "In the same quadrant: 2",
        "In different quadrants: -1",
    ]


def test_duplicate_records_multiply_neighbour_counts(write, out):
    fixes = write(
        *["1,1,-30,-40,2009-02-01 00:00:00"] * 2,
        "2,1,30,40,2008-06-30 23:59:59",
        "3,,5000,0,2009-03-08 02:30:00",
        "4,1,0,0,2009-07-01 00:00:00",
    )
    run("densest-points", fixes, 100, out)
    assert read_output_lines(out) == [
        "1,1,-30.0,-40.0,2009-02-01 00:00:00,5",
        "2,1,30.0,40.0,2008-06-30 23:59:59,2",
        "3,,5000.0,0.0,2009-03-08 02:30:00,0",
    ]


def test_popular_pois_ranks_poi_months_per_year(write, out):
    pois = write("10,a,0,0", "10,a,0,0", "20,b,1000,0", "30,c,9000,0", name="pois.csv")
    fixes = write(
        "1,1,1,0,2008-03-03 08:00:00",
        "1,1,1,0,2008-03-04 08:00:00",
        "1,1,2,0,2008-03-04 08:01:00",
        "1,1,100,0,2008-03-04 08:02:00",
        "2,1,1,0,2008-04-01 08:00:00",
        "2,1,1001,0,2008-04-01 09:00:00",
        "3,1,1,0,2008-04-05 08:00:00",
        "4,2,1001,0,2009-01-05 08:00:00",
        "5,2,1,0,2010-01-04 08:00:00",
    )
    run("popular-pois", fixes, pois, 100, out / "2008", out / "2009")
    assert (read_output_lines(out / "2008"), read_output_lines(out / "2009")) == (
        ["10,3", "10,1", "20,1"],
        ["20,1"],
    )


def test_sample_preserves_order_and_text_regardless_of_input_splits(
    write, out, configure
):
    lines = [f"{1000 - i} é" + "\r" * (i % 2) for i in range(999)]
    run("sample-lines", write(*lines), out)
    sampled = read_output_lines(out)
    assert len(sampled) == 99 and sampled == [line for line in lines if line in sampled]
    configure("spark.sql.files.maxPartitionBytes", 700)
    run("sample-lines", write(*lines), out)
    assert read_output_lines(out) == sampled


def test_lines_are_numbered_across_files_in_filename_order(spark, write, tmp_path):
    write("one", "", name="a.txt")
    write("three", "a longer file comes first in a scan", name="b.txt")
    numbered = text.read_lines(spark, str(tmp_path), skip_empty=True)
    assert collect_sorted(numbered) == [
        (1, "one"),
        (3, "three"),
        (4, "a longer file comes first in a scan"),
    ]


def test_extract_preserves_file_and_split_order_without_shuffle(
    spark, write, tmp_path_factory, configure
):
    configure("spark.sql.files.maxPartitionBytes", 900)
    configure("spark.sql.files.openCostInBytes", 1)
    files = [
        [f"{size},{n},2009-0{2 + n % 6}-01 00:00:00" for n in range(size)]
        for size in (3, 90, 50)
    ]
    [input_dir] = {
        write(*lines, name=f"{i}.csv").parent for i, lines in enumerate(files)
    }
    out = tmp_path_factory.mktemp("extract")
    extracted = extracts.extract_months(spark, str(input_dir), str(out))
    assert read_output_lines(out) == [
        line for lines in files for line in lines if "-07-" not in line
    ]
    assert not list(out.glob("split=*"))
    assert not re.search(
        r"\bExchange|parquet", extracted._jdf.queryExecution().executedPlan().toString()
    )


def test_extract_months_reports_bad_lines(write, out, caplog):
    source = write(
        "x,2008-06-30 23:59:59\r",
        "",
        "short",
        "2008-07-01 00:00:00",
        "2009-0\r2-01 00:00:00",
        "2009-٠٣-01 00:00:00",
    )
    for _ in range(2):
        run("extract-months", source, out)
    assert read_output_lines(out) == ["x,2008-06-30 23:59:59", "2009-02-01 00:00:00"]
    assert [
        json.loads(line)["line_no"] for line in read_output_lines(out / "_bad_lines")
    ] == [3, 6]
    assert "2 lines have no readable month" in caplog.text


def test_tile_boxes_writes_points_before_boxes(write, out, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    run(
        "tile-boxes",
        4,
        write(
            *(f"?,?,{x},{y},no time" for x in range(8) for y in range(8)), "1,1,NaN,0,"
        ),
        out,
    )
    assert sorted(read_output_lines(out)[:64]) == [
        f"{x}.0,{y}.0" for x in range(8) for y in range(8)
    ]
    assert read_output_lines(out)[64:] == [
        f"{x}.0,{y}.0,3.0,3.0" for x in (0, 4) for y in (0, 4)
    ]


def test_plot_raster_pads_each_axis_by_its_own_range(write, out):
    run(
        "plot-raster",
        write(
            "0,1000",
            " 1e2 ,1200\r",
            "0,1000",
            "-9,9,4,5",
            "1,2,3",
            "1,2,,",
            "NaN,1",
            "1d,2",
            "1e999,2",
            "",
        ),
        out,
    )
    assert read_output_lines(out / "frame") == ["-5.0,990.0,105.0,1210.0,960,720"]
    assert sorted(read_output_lines(out / "pixels")) == ["43,32,2", "916,687,1"]
    assert read_output_lines(out / "boxes") == ["-9.0,9.0,4.0,5.0"]


def test_draw_map_renders_blue_points_and_red_boxes(write, out):
    run(
        "plot-raster",
        write("0,0", "100,100", "30,30,40,400"),
        out,
        "--width",
        11,
        "--height",
        11,
    )
    run("draw-map", out, out / "map.png")
    png = (out / "map.png").read_bytes()
    rows = np.frombuffer(
        zlib.decompress(png[png.index(b"IDAT") + 4 :]), np.uint8
    ).reshape(11, -1)[:, 1:]
    ascii_rows = [
        "".join(
            "." if not a else "#" if r else "o" for r, _, _, a in row.reshape(11, 4)
        )
        for row in rows
    ]
    assert ascii_rows == [
        "...#...#..o",
        *["...#...#..."] * 6,
        "...#####...",
        *["." * 11] * 2,
        "o..........",
    ]


def test_overview_stage_can_be_rerun_independently(write, out):
    run(
        "overview",
        write(*(f"1,1,{n},7,2009-02-02 08:00:00" for n in range(200))),
        out,
        "--n-tiles",
        4,
    )
    pixels = sorted(read_output_lines(out / "raster/pixels"))
    assert len(read_output_lines(out / "sample")) == len(pixels) == 20
    run("plot-raster", out / "tiles", out / "raster")
    assert sorted(read_output_lines(out / "raster/pixels")) == pixels


def test_load_fixes_quarantines_bad_lines_with_raw_text(spark, write, out):
    status_by_bad_line = {
        "1,2,3,4": "field_count",
        "1,2,3,4,2009-02-02 08:00:00,": "field_count",
        "," * 30_000: "field_count",
        "tid,oid,lon,lat,time": "bad_value",
        "1,,3,4,2009-02-02 08:00:00": "bad_value",
        "1,2,3f,4,2009-02-02 08:00:00": "bad_value",
        "1,2,3,4,2009-02-02T08:00:00": "bad_value",
        "1,2,3,4,2009-02-02 24:00:00": "bad_value",
        f"{2**63},2,3,4,2009-02-02 08:00:00": "bad_value",
    }
    run(
        "load-fixes",
        write("1,2,3,4e0,2009-02-02 08:00:00\r", "", " \r", *status_by_bad_line),
        out / "table",
        out / "quarantine",
    )
    assert collect_sorted(spark.read.parquet(str(out / "table/year=2009/month=2"))) == [
        (1, 2, 3, 4, timestamp_at(0))
    ]
    assert (
        dict(
            spark.read.parquet(str(out / "quarantine"))
            .select("raw_line", "status")
            .collect()
        )
        == status_by_bad_line
    )


def test_load_pois_accepts_missing_tags(spark, write, out):
    run(
        "load-pois",
        write("1,,2,3", '2,"a",,3', "3,a,b,2,3"),
        out / "table",
        out / "quarantine",
    )
    assert collect_sorted(spark.read.parquet(str(out / "table"))) == [(1, None, 2, 3)]
    quarantine = spark.read.parquet(str(out / "quarantine")).select(
        "raw_line", "status"
    )
    assert collect_sorted(quarantine) == [
        ('2,"a",,3', "bad_value"),
        ("3,a,b,2,3", "field_count"),
    ]


def test_maintenance_jobs_accept_loaded_tables(spark, write, out):
    for name, tid in (("old", 1), ("late", 2)):
        run(
            "load-fixes",
            write(f"{tid},1,0,0,2009-02-02 08:00:00"),
            out / name,
            out / "quarantine",
        )
    run("load-pois", write("7,a,0,0"), out / "pois", out / "quarantine")
    write_table(out, "poi_edits", [(1, timestamp_at(0), False, 7, "b", 0.0, 0.0)])
    run("merge-fixes", out / "old", out / "history", "--create")
    run("merge-fixes", out / "late", out / "history")
    run("cluster-fixes", out / "history", out / "clustered")
    run("upsert-pois", out / "pois", out / "register", "--create")
    run("upsert-pois", out / "poi_edits.parquet", out / "register")
    run("export-pois", out / "register", out / "current")
    run("cluster-pois", out / "current", out / "arranged")
    run("refresh-footfall", out / "old", out / "pois", out / "footfall", "--create")
    run("refresh-footfall", out / "late", out / "pois", out / "footfall")
    assert collect_sorted(spark.read.parquet(str(out / "clustered")).select("tid")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted(spark.read.parquet(str(out / "arranged")).select("tags")) == [
        ("b",)
    ]
    assert collect_sorted(
        spark.read.parquet(str(out / "footfall/counts")).select(
            "cnt_before", "cnt_after"
        )
    ) == [(1, 2)]


def test_csv_round_trip_preserves_arbitrary_tags(spark, out):
    tags = [
        "a,b",
        'a"b',
        '"',
        " outer ",
        "back\\slash",
        "ends,in\\",
        '\\"',
        "#hash",
        "咭剏🙂",
        "tab\there",
        None,
    ]
    pois = [(poi_id, tag, 1e7 + 0.1, -1e-7) for poi_id, tag in enumerate(tags)]
    csv.write_csv(spark.createDataFrame(pois, schemas.POI), str(out))
    assert collect_sorted(csv.read_pois(spark, str(out))) == pois


@pytest.mark.parametrize(
    "field, value",
    [("12d", None), ("5f", None), ("0x1p3", None), (" 1.5e1 ", 15), ("-.5", -0.5)],
)
def test_all_readers_parse_numbers_consistently(spark, write, field, value):
    fixes = str(write(f"1,2,{field},4,2009-02-02 08:00:00"))
    pois = str(write(f"1,a,{field},4", name="pois.csv"))
    dfs = csv.read_fixes(spark, fixes), csv.read_validated_fixes(spark.read, fixes)
    dfs += csv.read_pois(spark, pois), csv.read_validated_pois(spark, pois)
    assert [df.first().lon for df in dfs] == [value] * 4


def test_outlines_count_each_box_once_and_are_not_clamped_to_frame(spark, write):
    shapes = write(
        "0,0",
        "100,100",
        "50,50,-20,-20",
        "50,50,0,0",
        "50,40,0,10",
        "100,0,900,0",
        "-90,-90,900,900",
    )
    pixels = {
        (px, py): n
        for px, py, n in maps.read_box_outlines(spark, str(shapes), 11, 11).collect()
    }
    square = {(px, py): 1 for px in (3, 4, 5) for py in (3, 4, 5) if (px, py) != (4, 4)}
    assert pixels == square | {(5, 5): 3, (5, 4): 2, (10, 0): 1}
    assert maps.read_box_outlines(spark, str(write("1,2,3,4"))).collect() == []


def test_single_report_runs_from_stored_tables(write, out):
    fixes = write(
        "1,1,-322357,4463408,2009-02-02 08:00:00",
        "1,1,-322350,4463408,2009-02-02 08:10:00",
        "2,,NaN,,",
    )
    pois = write("7,amenity=restaurant,-322357,4463408", name="pois.csv")
    run(
        "all-reports",
        fixes,
        pois,
        out / "fixes",
        out / "pois",
        100,
        out / "reports",
        "--n-files",
        2,
    )
    assert {
        report.name: read_output_lines(report)[:1]
        for report in (out / "reports").iterdir()
    } == {
        "pois_in_region": ["7,amenity=restaurant,-322357.0,4463408.0"],
        "hourly_visitors": ["08,1"],
        "quadrant_transitions": ["In the same quadrant: 1"],
        "densest_points": ["1,1,-322357.0,4463408.0,2009-02-02 08:00:00,1"],
        "popular_pois_2008": [],
        "popular_pois_2009": ["7,2"],
    }
    fixes.unlink()
    run("hourly-visitors", out / "fixes", out / "again", "--from-table")
    run(
        "sql",
        out / "fixes",
        "SELECT count(*), count_if(isnan(lon)) FROM fixes",
        out / "count",
        "--from-table",
    )
    assert read_output_lines(out / "again") + read_output_lines(out / "count") == [
        "08,1",
        "3,1",
    ]


def test_search_trips_uses_custom_coordinate_columns(spark, out, capsys):
    trips = [
        (1, 0.0, 0.0, 900.0, 0.0),
        (2, 0.0, 0.0, 899.0, 0.0),
        (3, 11.0, 0.0, 1000.0, 0.0),
    ]
    spark.createDataFrame(trips, ["tid", "a.x", "y", "lon", "lat"]).write.parquet(
        str(out / "trips")
    )
    pois = [(7, 0.0, 100.0), (7, 30.0, 40.0), (8, 0.0, 100.5), (9, 0.0, None)]
    spark.createDataFrame(pois, ["id", "y", "a.x"]).write.parquet(str(out / "pois"))
    shape_args = "--region=0,0,10,10", "--circle=1000,0,100"
    search_args = (
        "search-trips",
        out / "trips",
        out / "pois",
        100,
        out / "found",
        *shape_args,
    )
    run(
        *search_args,
        "--origin",
        "a.x,y",
        "--destination",
        "lon,lat",
        "--poi-position",
        "a.x,y",
    )
    assert collect_sorted(spark.read.parquet(str(out / "found"))) == [
        (1, 0, 0, 900, 0, 7, 50)
    ]
    with pytest.raises(SystemExit):
        run(*search_args)
    assert "no floating-point column from_lon" in capsys.readouterr().err


@pytest.mark.parametrize(
    "foreign", ["notes.txt", ".profile", "a=b.txt", "year=2009/notes.txt"]
)
def test_unrelated_file_among_part_files_prevents_overwrite(write, out, foreign):
    (out / "year=2009").mkdir(parents=True)
    for name in (foreign, *(f"part-{i:05}.csv" for i in range(200))):
        (out / name).write_text("keep me")
    with pytest.raises(SystemExit, match="2"):
        run("hourly-visitors", write("1,1,0,0,2009-02-02 08:00:00"), out)
    assert (out / foreign).read_text() == "keep me"


def test_sql_exposes_search_result_as_view(write, out):
    fixes = write("1,1,3,4,2009-02-02 08:00:00", "2,1,30,40,2009-02-02 08:00:00")
    run(
        "sql",
        fixes,
        "SELECT tid, distance_m FROM near",
        out,
        "--circle=0,0,5",
        "--view",
        "near",
    )
    assert read_output_lines(out) == ["1,5.0"]


def test_named_query_is_saved_as_parquet(spark, data_dir, out):
    run("query", "hourly_visitors", data_dir, out)
    assert spark.read.parquet(str(out)).columns == ["hour", "avg_trajectories"]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("hourly-visitors {folder}/missing {out}", "input not found"),
        ("hourly-visitors {fixes} {folder}", "overlaps"),
        ("hourly-visitors {fixes} {folder}/notes.txt", "will not replace"),
        ("hourly-visitors {folder}/* {out}", "overlaps"),
        ("draw-map {folder} {folder}/notes.txt", ".png"),
        ("merge-fixes {fixes} {out}", "create it first"),
        ("densest-points {fixes} nan {out}", "invalid radius"),
        ("tile-boxes 0 {fixes} {out}", "invalid count"),
        ("extract-months {fixes} {out} --months 6-2", "invalid month_range"),
        ("popular-pois {fixes} {fixes} 100 {out}", "one output for each"),
        ("popular-pois {fixes} {fixes} 100 {out} {out}", "overlaps"),
        ("query no_such_query {folder} {out}", "unknown query"),
        ("stream poi-footfall {folder} {out}", "needs a POI table"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(
    write, tmp_path, out, capsys, arguments, complaint
):
    fixes = write("1,1,0,0,2009-02-02 08:00:00")
    notes = write("keep me", name="notes.txt")
    with pytest.raises(SystemExit, match="2"):
        run(*arguments.format(folder=tmp_path, fixes=fixes, out=out).split())
    assert complaint in capsys.readouterr().err
    assert sorted(tmp_path.iterdir()) == [fixes, notes]
