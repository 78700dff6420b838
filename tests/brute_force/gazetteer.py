"""Reference implementations of the gazetteer build, loaders and audits."""

import io
import re
import struct
import zipfile
from datetime import date
from decimal import Decimal
from functools import cache
from itertools import combinations
from typing import NamedTuple

from tests.brute_force import words
from tests.brute_force.tables import Row, distinct, group_by, min_row_per_key, table

FEATURE_COLUMNS = "street street_phone paflag zip"
RANGE_COLUMNS = "tlid side fromhn tohn prenum zip"


def is_street(edge):
    return (edge.mtfcc or "").startswith("S")


def convert_range(row):
    digits_by_column = {
        column: words.split_digits(row[column])[1] for column in ("fromhn", "tohn")
    }
    numbers = {
        column: int(digits) if digits and len(digits) <= 18 else None
        for column, digits in digits_by_column.items()
    }
    return Row(row, prenum=words.split_digits(row.fromhn)[0], **numbers)


def convert_staged_tables(edges, names, ranges):
    """Build the ZIP codes per edge, feature-to-edge links, packed geometries and house number ranges."""
    zips = {}
    for row in ranges:
        zips.setdefault(row.tlid, set()).add(row.zip)
    for edge in filter(is_street, edges):
        for zip_code in filter(None, (edge.zipl, edge.zipr)):
            zips.setdefault(edge.tlid, set()).add(zip_code)
    names_with_zip = [
        Row(name, zip=zip_code)
        for name in names
        for zip_code in zips.get(name.tlid, ())
    ]
    names_by_key = {
        key: rows
        for key, rows in group_by(names_with_zip, "fullname paflag zip").items()
        if None not in key
    }
    features = {
        (row.fullname, words.phonetic_key(row.name), row.paflag, row.zip): sorted(
            {
                other.tlid
                for other in names_by_key.get((row.fullname, row.paflag, row.zip), [])
            }
        )
        for row in distinct(names_with_zip, "fullname name paflag zip")
        if row.name
    }
    deduped_edges = min_row_per_key(
        [edge for edge in edges if edge.fullname and edge.tlid in zips],
        "tlid",
        "statefp countyfp",
    )
    packed = {
        e.tlid: e.the_geom and [int(p[axis] * 1e6) for p in e.the_geom for axis in "xy"]
        for e in deduped_edges
    }
    lines = {
        tlid: v and [(x / 1e6, y / 1e6) for x, y in zip(v[::2], v[1::2])]
        for tlid, v in packed.items()
    }
    converted_ranges = [convert_range(row) for row in ranges]
    return Row(
        zips=zips,
        features=features,
        packed=packed,
        lines=lines,
        ranges=converted_ranges,
    )


class PartialDataDir(NamedTuple):
    """A data directory whose gazetteer is built incrementally from only the first `count` counties."""

    data_dir: str
    count: int

    def __str__(self):
        return self.data_dir


def _merge_counties(counties):
    features, packed, lines = {}, {}, {}
    for gazetteer in reversed(counties):
        features |= {
            key: sorted({*tlids, *features.get(key, ())})
            for key, tlids in gazetteer.features.items()
        }
        packed = packed | gazetteer.packed
        lines = lines | gazetteer.lines
    return Row(
        features=features,
        packed=packed,
        lines=lines,
        ranges=[r for gazetteer in counties for r in gazetteer.ranges],
    )


@cache
def staged_counties(data_dir):
    staged_tables = read_staged_tables(data_dir).values()
    return convert_by_county(
        *staged_tables, {row.county for rows in staged_tables for row in rows}
    )


@cache
def whole(data_dir):
    if isinstance(data_dir, PartialDataDir):
        return _merge_counties(
            list(staged_counties(data_dir.data_dir).values())[: data_dir.count]
        )
    return convert_staged_tables(
        *(table(data_dir, f"street_{name}") for name in ("edges", "names", "ranges"))
    )


def convert_by_county(edges, names, ranges, counties):
    tables = [group_by(rows, "county") for rows in (edges, names, ranges)]
    return {
        county: convert_staged_tables(*(rows.get(county, []) for rows in tables))
        for county in sorted(counties)
    }


def edge_zips(data_dir):
    return [
        Row(tlid=tlid, zip=zip_code)
        for tlid, zip_codes in whole(data_dir).zips.items()
        for zip_code in zip_codes
    ]


def packed_edges(data_dir):
    gazetteer = whole(data_dir)
    return [
        Row(tlid=tlid, packed=packed, line=gazetteer.lines[tlid])
        for tlid, packed in gazetteer.packed.items()
    ]


def house_ranges(data_dir):
    return [
        rows[0].only(RANGE_COLUMNS, copies=len(rows))
        for rows in group_by(whole(data_dir).ranges, RANGE_COLUMNS).values()
    ]


@cache
def extents(data_dir):
    extents_by_side = {}
    for (tlid, side), rows in group_by(whole(data_dir).ranges, "tlid side").items():
        starts, ends = (
            [row[column] for row in rows if row[column] is not None]
            for column in ("fromhn", "tohn")
        )
        flipped = bool(starts and ends and min(starts) > min(ends))
        lower_bounds, upper_bounds = (ends, starts) if flipped else (starts, ends)
        numbers = {
            "first_number": min(lower_bounds, default=None),
            "last_number": max(upper_bounds, default=None),
        }
        extents_by_side[tlid, side] = Row(
            tlid=tlid, side=side, flipped=flipped, **numbers
        )
    return extents_by_side


def side_extents(data_dir):
    return extents(data_dir).values()


def primary_places(data_dir):
    for places in group_by(table(data_dir, "places"), "zip").values():
        min_priority = min(place.priority for place in places)
        for place in places:
            if place.priority == min_priority:
                yield place.only(
                    "zip city state fips_county priority", n_names=len(places)
                )


def street_intersections(data_dir):
    gazetteer = whole(data_dir)
    streets_by_endpoint = {}
    for (street, phone, paflag, zip_code), tlids in gazetteer.features.items():
        for line in filter(
            None, map(gazetteer.lines.get, tlids if paflag == "P" else [])
        ):
            for point in (line[0], line[-1]):
                streets_by_endpoint.setdefault((zip_code, point), set()).add(
                    (street, phone)
                )
    for (zip_code, (lon, lat)), streets in streets_by_endpoint.items():
        for a, b in combinations(sorted(streets), 2):
            yield Row(
                zip=zip_code,
                street1=a[0],
                phone1=a[1],
                street2=b[0],
                phone2=b[1],
                lon=lon,
                lat=lat,
            )


def gazetteer_build(data_dir):
    gazetteer = whole(data_dir)
    ranges = group_by(gazetteer.ranges, "tlid")
    for feature, tlids in gazetteer.features.items():
        n_edges = sum(t in gazetteer.packed for t in tlids)
        n_ranges = sum(len(ranges.get(t, [])) for t in tlids)
        yield Row(
            zip(FEATURE_COLUMNS.split(), feature),
            tlids=tlids,
            n_edges=n_edges,
            n_ranges=n_ranges,
        )


def read_staged_tables(data_dir):
    edges = [
        Row(edge, county=edge.statefp + edge.countyfp)
        for edge in table(data_dir, "street_edges")
    ]
    return {
        "street_edges": edges,
        **{name: table(data_dir, name) for name in ("street_names", "street_ranges")},
    }


def gazetteer_increment(data_dir):
    existing_tlids, last_fid = set(), 0
    for county, gazetteer in staged_counties(data_dir).items():
        n_added = len(gazetteer.features)
        yield Row(
            county=county,
            features_added=n_added,
            first_fid=last_fid + 1 if n_added else None,
            last_fid=last_fid + n_added if n_added else None,
            links_added=sum(map(len, gazetteer.features.values())),
            edges_added=len(set(gazetteer.packed) - existing_tlids),
            edges_ignored=len(set(gazetteer.packed) & existing_tlids),
            ranges_added=len(gazetteer.ranges),
        )
        existing_tlids = existing_tlids | set(gazetteer.packed)
        last_fid = last_fid + n_added


def gazetteer_recluster(data_dir):
    gazetteer = whole(data_dir)
    for name, key, n in [
        ("place", "zip,priority", len(table(data_dir, "places"))),
        ("edge", "tlid", len(gazetteer.packed)),
        ("feature", "street_phone,zip", len(gazetteer.features)),
        ("feature_edge", "fid", sum(map(len, gazetteer.features.values()))),
        ("range", "tlid", len(gazetteer.ranges)),
    ]:
        yield Row(
            table_name=name,
            sort_key=key,
            rows_before=n,
            rows_after=n,
            rows_changed=0,
            rows_out_of_order=0,
        )


def place_key_rebuild(data_dir):
    return [
        row.only("zip city state", city_phone=words.place_key(row.city))
        for row in table(data_dir, "places")
    ]


def state_load(data_dir):
    places = table(data_dir, "places")

    @cache
    def lookup_state(state_fips):
        return min(
            (
                p.state
                for p in places
                if p.fips_county and p.fips_county.startswith(state_fips)
            ),
            default="unknown",
        )

    yield Row(table_name="places", state="national", n_rows=len(places), n_tlids=None)
    for name, rows in read_staged_tables(data_dir).items():
        for state, group in group_by(
            [Row(row, state=lookup_state(row.county[:2])) for row in rows], "state"
        ).items():
            yield Row(
                table_name=name,
                state=state,
                n_rows=len(group),
                n_tlids=len(group_by(group, "tlid")),
            )


def range_audit(data_dir):
    gazetteer = whole(data_dir)
    for county, rows in group_by(
        distinct(gazetteer.ranges, f"county {RANGE_COLUMNS}"), "county"
    ).items():
        complete = [
            Row(r, ends=(r.fromhn, r.tohn))
            for r in rows
            if None not in (r.fromhn, r.tohn)
        ]
        overlapping = [
            row
            for group in group_by(complete, "tlid side prenum").values()
            for row in group
            if any(
                o is not row
                and min(o.ends) <= max(row.ends)
                and min(row.ends) <= max(o.ends)
                for o in group
            )
        ]
        yield Row(
            county=county,
            n_ranges=len(rows),
            n_incomplete=len(rows) - len(complete),
            n_mixed_parity=sum(sum(row.ends) % 2 for row in complete),
            n_single=sum(row.fromhn == row.tohn for row in complete),
            n_overlapping=len(overlapping),
            n_without_edge=sum(not gazetteer.lines.get(row.tlid) for row in rows),
        )


def read_dbase(content):
    """Return the fields and records of a dBASE file, or None if it is truncated."""
    if len(content) < 32:
        return None
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    if len(content) < header_size + n_records * record_size:
        return None
    descriptors = [
        content[start : start + 32] for start in range(32, header_size - 1, 32)
    ]
    fields = [
        (desc[:11].rstrip(b"\0"), chr(desc[11]), desc[16], desc[17])
        for desc in descriptors
    ]
    stream = io.BytesIO(content[header_size:])
    records = []
    for record_no in range(1, n_records + 1):
        record = Row(record_no=record_no, deleted=stream.read(1) == b"*", texts=[])
        for name, field_type, width, decimals in fields:
            text = stream.read(width).decode("latin-1").strip(" ")
            text = (
                None
                if not text or field_type in "NF" and text.startswith("*")
                else text
            )
            record.texts.append(text)
            record[name.lower().decode("latin-1")] = (
                int(text) if text and field_type == "N" and not decimals else text
            )
        records.append(record)
    return fields, records


def _read_shapes(content):
    stream = io.BytesIO(content[100:])
    while header := stream.read(8):
        body = stream.read(2 * struct.unpack(">ii", header)[1])
        points = list(struct.iter_unpack("<dd", body[48:]))
        yield [
            Row(x=x, y=y)
            for i, (x, y) in enumerate(points)
            if i == 0 or points[i - 1] != (x, y)
        ] or None


def delivered(data_dir, layer):
    """Return the layer's records by county, skipping counties whose file set is unreadable."""
    files = {row.file_name: row.content for row in table(data_dir, "landing_files")}
    stems = {
        match[1]
        for name in files
        if (match := re.fullmatch(rf"(tl_\d+_\d+_{layer})\.\w+", name))
    }
    records_by_county = {}
    for stem in stems:
        members, county = files, stem.split("_")[2]
        if f"{stem}.zip" in files:
            if not zipfile.is_zipfile(io.BytesIO(files[f"{stem}.zip"])):
                continue
            archive = zipfile.ZipFile(io.BytesIO(files[f"{stem}.zip"]))
            members = {name: archive.read(name) for name in archive.namelist()}
        if attributes := read_dbase(members.get(f"{stem}.dbf", b"")):
            records = [Row(record, county=county) for record in attributes[1]]
            if layer != "edges":
                records_by_county[county] = [
                    record for record in records if not record.deleted
                ]
            elif f"{stem}.shp" in members:
                records_by_county[county] = [
                    Row(r, the_geom=line)
                    for r, line in zip(records, _read_shapes(members[f"{stem}.shp"]))
                ]
    return records_by_county


def _records(data_dir, layer):
    return [
        record for records in delivered(data_dir, layer).values() for record in records
    ]


def shapefile_load(data_dir):
    return [
        r.only("county record_no tlid mtfcc fullname zipl zipr the_geom")
        for r in _records(data_dir, "edges")
    ]


def attribute_file_load(data_dir):
    columns = "county record_no tlid fullname name paflag fromhn tohn side zip"
    return [
        r.only(columns, layer=layer)
        for layer in ("featnames", "addr")
        for r in _records(data_dir, layer)
    ]


def county_import(data_dir):
    layers = (_records(data_dir, layer) for layer in ("edges", "featnames", "addr"))
    counties = convert_by_county(*layers, delivered(data_dir, "edges"))
    lines = {
        tlid: line
        for gazetteer in reversed(counties.values())
        for tlid, line in gazetteer.lines.items()
    }
    ranges = group_by(
        [row for gazetteer in counties.values() for row in gazetteer.ranges], "tlid"
    )
    for county, gazetteer in counties.items():
        for feature, tlids in gazetteer.features.items():
            for tlid in tlids:
                counts = {
                    "n_vertices": lines.get(tlid) and len(lines[tlid]),
                    "n_ranges": len(ranges.get(tlid, [])),
                }
                yield Row(
                    zip(FEATURE_COLUMNS.split(), feature),
                    county=county,
                    tlid=tlid,
                    **counts,
                )


def attribute_schemas(data_dir):
    for file in table(data_dir, "landing_files"):
        fields, _ = (
            file.file_name.endswith(".dbf") and read_dbase(file.content) or ([], [])
        )
        column_names = []
        for field_no, (raw_name, field_type, width, decimals) in enumerate(fields):
            name = re.sub(
                "^(?=_|(gid|tableoid|cmax|xmax|cmin|primary|oid|ctid)$)",
                "__",
                raw_name.lower().decode("latin-1"),
            )
            column_names.append(f"{name}__{field_no}" if name in column_names else name)
            if field_type not in "NF":
                sql_type = (
                    "boolean"
                    if field_type == "L"
                    else "date" if field_type == "D" else "string"
                )
            elif width > 18:
                sql_type = f"decimal({width},{decimals})"
            else:
                sql_type = (
                    "double"
                    if decimals
                    else "smallint" if width < 5 else "int" if width < 10 else "bigint"
                )
            yield file.only(
                "file_name",
                field_no=field_no,
                raw_name=raw_name.decode("latin-1"),
                column_name=column_names[-1],
                column_type=sql_type,
            )


def _parse_date(text):
    return None if text == "00000000" else date.fromisoformat(text)


def attribute_table_load(data_dir):
    files = [
        file
        for file in table(data_dir, "landing_files")
        if file.file_name.lower().endswith(".dbf")
    ]
    schemas = group_by(attribute_schemas(data_dir), "file_name")
    columns = {
        field.column_name for file in files for field in schemas.get(file.file_name, [])
    }
    parsers = {"string": str, "double": float, "decimal": Decimal, "date": _parse_date}
    parsers["boolean"] = {"T": True, "Y": True, "F": False, "N": False}.get
    for file in files:
        for record in read_dbase(file.content)[1] if file.file_name in schemas else []:
            values = {
                field.column_name: text
                and parsers.get(field.column_type.partition("(")[0], int)(text)
                for field, text in zip(schemas[file.file_name], record.texts)
            }
            if not record.deleted:
                yield Row(
                    dict.fromkeys(columns) | values,
                    set_path=file.file_name[:-4],
                    record_no=record.record_no,
                )
