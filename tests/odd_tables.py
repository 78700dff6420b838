"""Generate input tables for a small synthetic country, with a high proportion of edge cases.

All names, addresses and coordinates are synthetic, and malformed files and strings are intentional.
Values are sampled repeatedly from small pools so that ties and key collisions are common.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests import file_formats

# A well-formed address on a valid street, for happy-path tests.
BASE_ADDRESS = "150 Larch Ave, Oakby, AV 01001"

_LINE_TYPE = pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
_COLUMN_TYPES = {
    **dict.fromkeys(
        "tlid tfidl tfidr tnidf tnidt row_id record_id location_id loc_id".split(),
        pa.int64(),
    ),
    **dict.fromkeys("shape_id route_id edit_id".split(), pa.int64()),
    **dict.fromkeys("rating piece seq vertex_no".split(), pa.int32()),
    **dict.fromkeys(
        "latitude longitude true_lat true_lon lat lon x y z m".split(), pa.float64()
    ),
    **dict.fromkeys(
        "received_at entered_at modified_at edited_at".split(),
        pa.timestamp("us", "UTC"),
    ),
    "the_geom": _LINE_TYPE,
    "rings": pa.list_(_LINE_TYPE),
    "content": pa.binary(),
}
COLUMNS = {
    "street_edges": "tlid statefp countyfp tfidl tfidr mtfcc fullname zipl zipr featcat hydroflg railflg roadflg "
    "tnidf tnidt the_geom",
    "street_names": "tlid county fullname name predirabrv pretypabrv prequalabr sufdirabrv suftypabrv linearid "
    "mtfcc paflag",
    "street_ranges": "tlid county fromhn tohn side zip plus4 fromtyp totyp arid mtfcc",
    "places": "zip city state lat lon status fips_class fips_place fips_county priority",
    "lexicon": "kind term standard",
    "addresses": "row_id file_name received_at record_id site_code entered_at address note",
    "known_locations": "location_id location_source_value latitude longitude state_abbr prenum house_number sufnum "
    "street city region_name postal_code plus4",
    "run_outputs": "loc_id file_name true_lat true_lon lat lon rating",
    **dict.fromkeys(
        ("landing_files", "layer_files", "run_files"), "file_name modified_at content"
    ),
    "area_shapes": "shape_id kind name county rings",
    "route_vertices": "route_id piece seq x y z m",
    "vertex_edits": "edit_id route_id piece op vertex_no x y z m edited_at",
}

_LEXICON = {
    "direction": "north>n, south>s, west>w, north west>nw",
    "qualifier": "upper>upr",
    "prefix": "highway>hwy, trunk highway>tk hwy, avenue>ave",
    "suffix": "street>st, avenue>ave, road>rd, ring road>ring rd, grove>grv",
    "name": "mt>mount, ft>fort, grv>grove, ave>avenue",
    "state": "alvoria>av, dalmere>dm, west dalmere>wd",
    "institution": "care home>care home",
    "placeholder": "n/a>n/a, unknown>unknown",
}
_PLACES = [
    ("01001", "Oakby", "AV", "1"),
    ("01001", "Mt Oakby", "AV", "1"),
    ("01001", "Oakbe", "AV", "2"),
    ("01002", "Oakby", "AV", "2"),
    ("01002", "Elm Grove", "AV", "1"),
    ("01003", "Seleña", "AV", "3"),
    ("01009", "2 Mills", "AV", "1"),
    ("02001", "Oakby", "DM", "1"),
    ("02001", "Dalmere", "WD", "1"),
    ("02002", "L'Anse-Ft. West", "DM", "A"),
    ("03001", "w", "WD", "1"),
    ("03002", "?", "WD", "1"),
]
_STREETS = [
    ("Mill St", "Mill"),
    ("Mill Rd", "Mill"),
    ("N Mill St", "Mill"),
    ("Mill St", "Mile End"),
    ("Mell St", "Mell"),
    ("3rd Ave", "3rd"),
    ("Third Ave", "Third"),
    ("Tk Hwy 12", "12"),
    ("Twenty-First St NW", "Twenty-First"),
    ("North St", "North"),
    ("W Ring Rd", "W"),
    ("Mt Peña Grv", "Mt Peña"),
    ("Dalmere", "Dalmere"),
    ("Oakby Rd", "Oakby"),
    ("Fish And Game Rd", "Fish And Game"),
    (None, "Mill"),
    ("Mill St", None),
    ("", ""),
]
_ZIPS = ["01001", "01001", "01001", "01002", "01002", "01004", "02001", "", None]
_COUNTIES = ["01001", "01002", "02001", "77001"]
_BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def write(output_dir, seed=7):
    """Generate all input tables and write them to a directory."""
    rng = random.Random(seed)
    edges, names, ranges = _generate_street_tables(rng)
    tables = {
        "street_edges": edges,
        "street_names": names,
        "street_ranges": ranges,
        "places": _generate_places(rng),
        "lexicon": _build_lexicon(),
        "addresses": _generate_addresses(rng),
        "known_locations": _generate_known_locations(rng),
        "run_outputs": _generate_run_outputs(rng),
        "landing_files": _build_landing_files(edges, names, ranges),
        "area_shapes": _generate_area_shapes(rng),
        "route_vertices": _generate_route_vertices(rng),
        "vertex_edits": _generate_vertex_edits(rng),
        "layer_files": _generate_layer_files(rng),
        "run_files": _generate_run_files(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def write_table(output_dir, name, rows):
    """Write rows as a Parquet input table, filling missing columns with nulls."""
    types = _COLUMN_TYPES | (
        dict.fromkeys(("lat", "lon"), pa.decimal128(9, 6)) if name == "places" else {}
    )
    schema = pa.schema(
        {column: types.get(column, pa.string()) for column in COLUMNS[name].split()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet")


def _grid_point(column, row):
    """Return a grid point as (lon, lat). Power-of-two spacing keeps midpoints and side-of-line tests exact."""
    return -100 + column / 1024, 40 + row / 1024


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_street_tables(rng):
    edges, names, ranges = [], [], []
    for tlid in range(1, 141):
        column, row = rng.randrange(6), rng.randrange(6)
        end = column + rng.randint(-1, 1), row + rng.randint(-1, 1)
        node_id_offset = 1000 * (tlid % 3) if tlid > 120 else 0
        for county in rng.sample(_COUNTIES, rng.choice([1, 1, 1, 2])):
            inner_vertices = [
                _grid_point(column + rng.random(), row + rng.random())
            ] * rng.choice([0, 0, 1, 2])
            line = rng.choice(
                [[_grid_point(column, row), *inner_vertices, _grid_point(*end)]] * 12
                + [None, []]
            )
            aliases = rng.sample(_STREETS, rng.randint(1, 2))
            edges.append(
                dict(
                    tlid=tlid,
                    statefp=county[:2],
                    countyfp=county[2:],
                    mtfcc=rng.choice(
                        ["S1400"] * 24 + ["S1200", "H3010", "s1400", None]
                    ),
                    fullname=aliases[0][0],
                    zipl=rng.choice(_ZIPS),
                    zipr=rng.choice(_ZIPS),
                    tnidf=node_id_offset + 10 * column + row,
                    tnidt=node_id_offset + 10 * end[0] + end[1],
                    the_geom=line,
                )
            )
            for fullname, name in aliases:
                flag = rng.choice(["P", "P", "P", "P", "A", "A", None])
                names.append(
                    dict(
                        tlid=tlid,
                        county=county,
                        fullname=fullname,
                        name=name,
                        paflag=flag,
                    )
                )
            ranges += [
                _generate_house_range(rng, rng.choice([tlid] * 20 + [999]), county)
                for _ in range(rng.randrange(5))
            ]

    base_street = dict(
        tlid=500,
        county="01001",
        statefp="01",
        countyfp="001",
        fullname="Larch Ave",
        mtfcc="S1400",
    )
    edges.append(
        dict(
            base_street,
            tnidf=5000,
            tnidt=5001,
            the_geom=[(-100.01, 40.0), (-100.01, 40.001)],
        )
    )
    edges.append(
        dict(
            base_street,
            tlid=501,
            tnidf=5001,
            tnidt=5002,
            the_geom=[(-100.01, 40.001), (-97.5, 43.0)],
        )
    )
    names.append(dict(base_street, name="Larch", paflag="P"))
    ranges.append(dict(base_street, fromhn="100", tohn="200", side="R", zip="01001"))
    return (_with_duplicates(rng, rows) for rows in (edges, names, ranges))


def _generate_house_range(rng, tlid, county):
    prefix = rng.choice([""] * 8 + ["N", "n", "3-"])
    start = 10 * rng.randrange(30) + rng.randrange(2)
    bounds = [
        f"{prefix}{max(0, start + offset)}"
        for offset in (0, rng.choice([-20, 0, 8, 9, 10, 150]))
    ]
    fromhn, tohn = (
        rng.choice([bound] * 30 + [None, "", "12A", "9" * 19, "007"])
        for bound in bounds
    )
    return dict(
        tlid=tlid,
        county=county,
        fromhn=fromhn,
        tohn=tohn,
        side=rng.choice("LR"),
        zip=rng.choice(_ZIPS),
    )


def _generate_places(rng):
    rows = []
    for index, (zip_code, city, state, priority) in enumerate(_PLACES):
        lon, lat = (
            round(Decimal(value), 6)
            for value in _grid_point(rng.uniform(-9, 15), rng.uniform(-9, 15))
        )
        rows.append(
            dict(
                zip=zip_code,
                city=city,
                state=state,
                priority=priority,
                lon=lon,
                lat=None if index == 5 else lat,
            )
        )
        rows[-1]["fips_county"] = None if index == 4 else zip_code[:2] + "001"
    return rows


def _build_lexicon():
    mappings = {
        (kind, *pair.split(">"))
        for kind, entries in _LEXICON.items()
        for pair in entries.split(", ")
    }
    mappings |= {(kind, standard, standard) for kind, _, standard in mappings}
    return [
        dict(kind=kind, term=term, standard=standard)
        for kind, term, standard in sorted(mappings)
    ]


def _generate_street_text(rng):
    variants = [
        "Mlil Street",
        "north west mill ring road",
        "03 Avenue",
        "three ave",
        "21st St",
        "Trunk Highway twelve",
    ]
    return rng.choice(
        [name for name, _ in _STREETS if name]
        + variants
        + ["St", "Mount Pena Grove", "Nowhere Rd", "-", ""]
    )


def _generate_address_text(rng):
    number = rng.choice(
        [str(rng.randrange(320))] * 8
        + ["", "", "0", "N120", "3-07", "12B", "12 34", "1" * 19, "12"]
    )
    street = _generate_street_text(rng)
    if rng.random() < 0.25:
        number = ""
        street = f"{street} {rng.choice(['and', '&', 'AT', '@'])} {_generate_street_text(rng)}"
    city = rng.choice(
        [place[1] for place in _PLACES]
        + ["Oakby", "Mount Oakby", "Elm Grv", "two mills", "", ""]
    )
    state = rng.choice(["AV", "av", "Alvoria", "West Dalmere", "Dalmere", "XX", "", ""])
    zip_code = rng.choice(
        [
            "01001",
            "01001",
            "01002-1234",
            "01003",
            "01004",
            "01009",
            "02001",
            "99999",
            "",
            "",
        ]
    )
    text = rng.choice([", ", " ", ",", " ,, "]).join(
        filter(None, [f"{number} {street}", city, f"{state} {zip_code}"])
    )
    return rng.choice(
        [text, text, text.upper(), f"\t{text} ", f"# {text} .", f"{text} "]
    )


def _generate_addresses(rng):
    edge_cases = [
        None,
        "",
        " \t",
        " 　",
        "???",
        "住所",
        "N/A",
        " unknown .",
        "01001",
        "Dalmere",
        "12 Dalmere 02001",
    ]
    edge_cases += [
        "P.O.Box 5, Mill St, 01001",
        "PO Box 7 Mill St Oakby",
        "Box & Mill St 01001",
        "po 3, oakby",
        "Oakby 01003",
    ]
    edge_cases += [
        "Care Home, 12 Mill St 01001",
        "scare homes 01002",
        "12 Mill St\nOakby",
        "123456701001",
        "1 01001",
        "1, 01001",
    ]
    edge_cases += [
        "9 Mill St, " + "ring twice at the blue door, " * 12 + f"{suffix} 01001"
        for suffix in ("left", "right")
    ]
    rows = []
    for row_id, address in enumerate(
        edge_cases
        + [BASE_ADDRESS] * 150
        + _with_duplicates(rng, [_generate_address_text(rng) for _ in range(700)])
    ):
        file_index = rng.randrange(6)
        rows.append(
            dict(
                row_id=row_id,
                file_name=f"batch {5 - file_index}.csv",
                received_at=_BASE_TIMESTAMP + timedelta(days=file_index // 2),
                record_id=rng.choice([None, rng.randrange(300)]),
                site_code=rng.choice(["007", "010", None]),
                address=address,
                note=rng.choice(
                    [
                        None,
                        "",
                        ' "a", \\b\\',
                        "two\nlines",
                        "cr\r\nlf",
                        "lone\rcr",
                        "#確認",
                        '""',
                        "null",
                    ]
                ),
            )
        )
    return rows


def _generate_known_locations(rng):
    edge_cases = [
        (None, 40.0),
        (math.nan, math.nan),
        (40.0, -100.0),
        (181.0, 0.0),
        (0.0, 0.0),
        (-180.0, -90.0),
        (180.0, 90.0),
    ]
    points = [
        _grid_point(rng.randrange(-4, 32) / 4, rng.randrange(-4, 32) / 4)
        for _ in range(150)
    ]
    points += [
        _grid_point(rng.gauss(0, scale), rng.gauss(0, scale))
        for scale in (3, 30, 3000)
        for _ in range(25)
    ]
    rows = [
        dict(
            location_id=rng.randrange(200),
            location_source_value=rng.choice(
                [_generate_address_text(rng)] * 9 + [None, ""]
            ),
            longitude=lon,
            latitude=lat,
            state_abbr=rng.choice(["AV", "AV", "av", "DM", "gu", "", None]),
            prenum=rng.choice([None, None, "", "N"]),
            house_number=rng.choice(
                [None, None, "", "12B", "x", str(rng.randrange(300))]
            ),
            sufnum=rng.choice([None, "b"]),
            street=rng.choice(
                [
                    None,
                    _generate_street_text(rng),
                    f"{rng.randrange(300)} {_generate_street_text(rng)}",
                    "N5a,  Mill  St.",
                ]
            ),
            city=rng.choice([None, "Oakby", "OAKBY", "SELEÑA", " Elm  Grove"]),
            region_name=rng.choice([None, "AV", "av", "ALVORIA", "Atlantis"]),
            postal_code=rng.choice([None, "", "01001", "01002", "1001"]),
            plus4=rng.choice([None, "0001"]),
        )
        for lon, lat in edge_cases + points
    ]
    base_location = dict(
        location_source_value=BASE_ADDRESS,
        longitude=-100.0099,
        latitude=40.0005,
        state_abbr="wd",
    )
    return _with_duplicates(
        rng,
        rows + [dict(base_location, location_id=1000 + offset) for offset in range(10)],
    )


def _generate_run_outputs(rng):
    rows = []
    for _ in range(300):
        loc_id = rng.randrange(60)
        true_lon, true_lat = _grid_point(loc_id, loc_id)
        rows.append(
            dict(
                loc_id=loc_id,
                file_name=rng.choice(
                    ["atlas-x-AV.csv", "beacon-1.2-AV.csv", "beacon-dm.csv", "lone"]
                ),
                true_lat=rng.choice([true_lat] * 20 + [None, 91.0]),
                true_lon=true_lon,
                lat=rng.choice(
                    [
                        true_lat,
                        true_lat + rng.gauss(0, 0.01),
                        90.0,
                        0.0,
                        0.000025,
                        None,
                        math.nan,
                    ]
                ),
                lon=rng.choice(
                    [
                        true_lon,
                        true_lon,
                        true_lon + rng.gauss(0, 0.01),
                        180.0,
                        -181.0,
                        None,
                    ]
                ),
                rating=rng.choice([None, 0, 0, 3, 20]),
            )
        )
    return _with_duplicates(rng, rows) + [
        dict(loc_id=1, file_name="empty-WD.csv"),
        *[
            dict(
                loc_id=n,
                file_name="flat-WD.csv",
                true_lat=0.0,
                true_lon=0.0,
                lat=0.0,
                lon=n,
                rating=1,
            )
            for n in range(3)
        ],
    ]


def _build_landing_files(edges, names, ranges):
    files = {}
    for county, layout in zip(
        _COUNTIES, ("zipped", "loose", "broken names", "broken edges")
    ):
        for layer, table_name, rows in (
            ("edges", "street_edges", edges),
            ("featnames", "street_names", names),
            ("addr", "street_ranges", ranges),
        ):
            county_rows = [
                row
                for row in rows
                if (row.get("county") or row["statefp"] + row["countyfp"]) == county
            ]
            columns = [
                column
                for column in COLUMNS[table_name].split()
                if column not in ("county", "the_geom")
            ]
            fields = [
                (
                    (c.upper(), "N", 10, 0)
                    if c in _COLUMN_TYPES
                    else (c.upper(), "C", 24, 0)
                )
                for c in columns
            ]
            stem = f"tl_2020_{county}_{layer}"
            members = {
                f"{stem}.dbf": file_formats.build_dbase_file(
                    fields,
                    [map(row.get, columns) for row in county_rows],
                    deleted=[1, 4],
                )
            }
            if layer == "edges":
                shape_records = [
                    file_formats.build_shape_record(
                        row["the_geom"] and [row["the_geom"]]
                    )
                    for row in county_rows
                ]
                members |= zip(
                    (f"{stem}.shp", f"{stem}.shx"),
                    file_formats.build_shapefile(shape_records),
                )
            is_truncated = (layout, layer) in (
                ("broken names", "featnames"),
                ("broken edges", "edges"),
            )
            archive = file_formats.build_zip_archive(members)[
                : 200 if is_truncated else None
            ]
            files |= members if layout == "loose" else {f"{stem}.zip": archive}
    del files["tl_2020_02001_addr.zip"]

    fields = [
        ("GID", "N", 4, 0),
        ("gid", "N", 5, 0),
        ("_A", "F", 10, 0),
        ("AÑO", "N", 19, 0),
        ("Label", "C", 9, 0),
    ]
    fields += [
        ("LABEL", "L", 1, 0),
        ("label__5", "D", 8, 0),
        ("XMIN", "F", 18, 6),
        ("XMAX", "N", 19, 2),
    ]
    parcel = (
        -12,
        40000,
        "7",
        10**19 - 1,
        "007 Peña",
        "T",
        "20240229",
        "-0.125",
        "1234.50",
    )
    files["parcels.dbf"] = file_formats.build_dbase_file(
        fields, [parcel, parcel, [None] * len(fields)], deleted=[1]
    )
    files["lots.dbf"] = file_formats.build_dbase_file(
        [("GID", "N", 9, 0)], [(123456789,)]
    )
    files["no_records.dbf"] = file_formats.build_dbase_file(fields[:1], [])
    files["cut_off.dbf"] = files["parcels.dbf"][:70]
    files[
        "timings.jsonl"
    ] = b"""{"state": "AV", "container": "atlas", "build_time": 2, "run_time": 0.5}\r
{"container": "atlas", "build_time": "3", "run_time": 1e2, "more": [{}]}
 {"container": 5, "build_time": true, "run_time": 7.25}
{}

{"container": "atlas", "build_time": 9} trailing
{"container": "atlas"}, {"container": "atlas"}
{'container': 'atlas'}
[{"container": "atlas"}]
{"container": "b1", "run_time": 1}]}
{"container": "b2"}], "z": [1
{"container": "b3"}, {}]
null
{"container": "beacon", "run_time": null}
{"container": "beacon", "run_ti"""
    return [
        dict(file_name=name, modified_at=_BASE_TIMESTAMP, content=content)
        for name, content in files.items()
    ]


def _generate_ring(rng, column, row, radius):
    if rng.random() < 0.7:
        offsets = [(-1, -1), (-1, 1), (1, 1), (1, -1)]
    else:
        angles = [math.tau * step / 70 for step in range(70)]
        offsets = [
            (math.cos(a) * (scale := rng.uniform(0.7, 1)), math.sin(a) * scale)
            for a in angles
        ]
    points = [
        _grid_point(column + radius * dx, row + radius * dy) for dx, dy in offsets
    ][:: rng.choice([1, -1])]
    return rng.choice(
        [points + points[:1]] * 12
        + [points, points[:2] + points[:1], points[:1] * 4, []]
    )


def _generate_area_shapes(rng):
    shapes = [
        None,
        [],
        [[]],
        [[(0.0, 0.0)]],
        [[(-0.0, 0.0)]],
        [[(200.0, 1.0), (201.0, 2.0)]],
        [[(45.0, 1.0), (46.0, 2.0)]],
    ]
    shapes += [
        [[(-123.456789, 26.54321)]],
        [
            [
                _grid_point(-900, -900),
                _grid_point(-900, 900),
                _grid_point(3, 2),
                _grid_point(-900, -900),
            ]
        ],
    ]
    for _ in range(45):
        column, row = rng.randrange(14) / 2, rng.randrange(14) / 2
        radii = rng.sample([0.125, 0.25, 0.5, 1, 1.5], rng.randint(1, 4))
        shapes.append(
            [
                _generate_ring(rng, column + rng.choice([0, 0, 0, 1]), row, radius)
                for radius in radii
            ]
        )
    kinds = ["block", "district", "water", "water", None]
    return [
        dict(shape_id=n, kind=rng.choice(kinds), rings=rings)
        for n, rings in enumerate(_with_duplicates(rng, shapes))
    ]


def _generate_layer_files(rng):
    files = {
        "read me.txt": b"",
        "empty.zip": b"",
        "notes.zip": file_formats.build_zip_archive({"dbf": b""}),
    }
    for shape_type in (
        base_type + offset for base_type in (1, 3, 5, 8) for offset in (0, 10, 20)
    ):
        shape_records = []
        for _ in range(8):
            parts = [
                ring
                for radius in (0.25, 1.5, 0.5)
                if (ring := _generate_ring(rng, rng.randrange(2), 0, radius))
            ]
            if shape_type % 10 == 3:
                parts = [
                    part[:1] * rng.randint(1, 3) + part[1 : rng.randint(1, 4)]
                    for part in parts
                ]
            extra_dims = (
                rng.choice([1, 2]) if shape_type // 10 == 1 else shape_type // 20
            )
            parts = [
                [
                    (*point, *rng.choices([1.5, 1.5, 7.0], k=extra_dims))
                    for point in part
                ]
                for part in parts
            ]
            shape_records.append(
                file_formats.build_shape_record(
                    rng.choice([parts] * 7 + [[]]), shape_type
                )
            )
        fields = rng.sample(
            [("Feat_Id", "N", 14, 0), ("NAME", "C", 9, 0), ("GRADE", "N", 8, 2)],
            rng.choice([2, 3]),
        )
        dbf_records = [
            [rng.choice([None, "007", "12"]) for _ in fields] for _ in shape_records
        ]
        members = file_formats.build_shapefile_set(
            "lakes.v2",
            shape_records,
            file_formats.build_dbase_file(fields, dbf_records, deleted=[1]),
        )
        members["lakes.v2.DBF"], folder = (
            members.pop("lakes.v2.dbf"),
            f"drop {shape_type}",
        )
        truncated_name, missing_name = rng.choices(sorted(members), k=2)
        corrupt_members = {
            f"cut/{name}": content[: -9 if name == truncated_name else None]
            for name, content in members.items()
        }
        corrupt_members |= {
            f"few/{name}": content
            for name, content in members.items()
            if name != missing_name
        }
        files |= {
            f"{folder}/{name}": content
            for name, content in rng.choice([members, corrupt_members]).items()
        }
        files[f"{folder}/all.ZIP"] = file_formats.build_zip_archive(
            members | corrupt_members
        )[: rng.choice([None, None, None, 300])]
    files |= file_formats.build_shapefile_set(
        "no records", [], file_formats.build_dbase_file(fields, [])
    )
    return [
        dict(file_name=name, modified_at=_BASE_TIMESTAMP, content=content)
        for name, content in files.items()
    ]


def _generate_run_files(rng):
    edge_cases = [
        "",
        "NA",
        "NaN",
        "inf",
        '"41,5"',
        "12.0",
        "12.5",
        "2.6e+01",
        " 7 ",
        '"8"',
        "1e999",
        "1e-400",
        "-0.0e5",
        "5d",
    ]
    edge_cases += [
        ".5",
        "5.",
        "+3",
        "95",
        "3000000000",
        "9007199254740993",
        "9223372036854775808",
        "0x10",
        "1_0",
    ]
    notes = [
        "",
        '"a, ""b"""',
        '"two\nlines"',
        '"cr\r\n\r\nlf"',
        "back\\",
        '"back\\"',
        "確認",
    ]
    files = {
        "empty.csv": "",
        "mark.csv": "\ufeff",
        "only-header.csv": "loc_id,lat\n",
        "old.csv.bak": "loc_id\n1\n",
    }
    for name in (
        "solo.csv",
        "run-1/b-x-OR.CSV",
        "run-1/atlas-1.2-AV.csv",
        "run-2/atlas-1.2-AV.csv",
        "run 3/c-AV.csv",
    ):
        columns = rng.sample(
            "loc_id true_lat true_lon lat lon rating note LAT".split(),
            rng.choice([7, 8, 8]),
        )
        lines = [",".join(rng.choice([column, f'"{column}"']) for column in columns)]
        for _ in range(60):
            values = [
                rng.choice(notes if column == "note" else edge_cases + ["40"] * 60)
                for column in columns
            ]
            lines.append(
                rng.choice(
                    [",".join(values)] * 9
                    + [",".join(values[1:]), ",".join(values) + ",", "", " "]
                )
            )
        text = rng.choice(["\n", "\r\n"]).join(lines + lines[:3])
        files[name] = rng.choice(["", "\ufeff"]) + text + rng.choice(["", "\n"])
    return [
        dict(file_name=name, modified_at=_BASE_TIMESTAMP, content=text.encode())
        for name, text in files.items()
    ]


def _generate_route_vertices(rng):
    routes = []
    for _ in range(30):
        has_z = rng.random() < 0.8
        has_m = rng.random() < 0.8
        pieces = []
        for _ in range(rng.randint(1, 3)):
            column, row, points = rng.randrange(6), rng.randrange(6), []
            for _ in range(rng.choice([1, 2, 3, 8, 25])):
                z = rng.choice([50.0, 100.0, 120.0, 120.0, 150.0, 170.5])
                m = rng.choice([-300.0, 0.0, 250.0, 260.0, 1000.0])
                points.append(
                    (
                        *_grid_point(column, row),
                        z if has_z else None,
                        m if has_m else None,
                    )
                )
                column = column + rng.randint(-2, 2) / 2
                row = row + rng.choice([-1, -0.5, 0, 0, 0.5, 1])
            pieces.append(points)
        routes.append(pieces)
    routes += [
        routes[0][::-1],
        [points[::-1] for points in routes[1]],
        routes[2] * 2,
        routes[2] * 3,
    ]
    routes.append(
        [
            [
                (260.0, 1.0, 120.0, 0.0),
                (180.0, 1.0, None, 600.0),
                (0.0, 1.0, 130.0, None),
                (0.0, 2.0, 160.0, 5.0),
            ]
        ]
    )
    rows = []
    for route_id, pieces in enumerate(routes):
        for piece, points in enumerate(pieces):
            seq_numbers = sorted(rng.sample(range(-9000, 30000), len(points)))
            rows += [
                dict(zip("xyzm", point), route_id=route_id, piece=piece, seq=n)
                for n, point in zip(seq_numbers, points)
            ]
    return _with_duplicates(rng, rows)


def _generate_vertex_edits(rng):
    edits = [
        dict(
            edit_id=edit_id,
            route_id=rng.choice([0, rng.randrange(40)]),
            piece=rng.randrange(2),
            op=rng.choice(
                [
                    "append",
                    "insert",
                    "insert",
                    "replace",
                    "remove",
                    "remove",
                    "remove",
                    "undo",
                    None,
                ]
            ),
            vertex_no=rng.choice([None, -1, 0, 0, 1, 2, 3, 8, 99]),
            x=rng.choice([rng.random()] * 9 + [None]),
            y=rng.random(),
            z=rng.choice([None, 5.0]),
            edited_at=_BASE_TIMESTAMP + timedelta(hours=rng.randrange(9)),
        )
        for edit_id in range(300)
    ]
    return _with_duplicates(rng, edits)
