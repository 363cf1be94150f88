"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime, timedelta

from layerwise.llm.revisits import add_canonical_url, resolve_revisits
from layerwise.llm.warc import parse_records, read_warc
from layerwise.session import default_settings
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import physical_plan, collect_sorted_rows

URL = "http://example.org/a"
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_warc_record(name, kind, block, minute=0, url=URL, **extra_fields):
    timestamp = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    fields = {
        "Type": kind,
        "Record-ID": name,
        "Date": f"{timestamp:%FT%TZ}",
        "Target-URI": url,
    } | extra_fields
    header = "".join(
        f"WARC-{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items() if v
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_http_message(status, headers):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()


def make_response_record(
    name, minute, *headers, payload=b"body", status=200, **extra_fields
):
    return make_warc_record(
        name,
        "response",
        make_http_message(status, headers) + payload,
        minute,
        **extra_fields,
    )


def make_revisit_record(name, minute, *headers, **extra_fields):
    return make_warc_record(
        name,
        "revisit",
        make_http_message(304, headers),
        minute,
        Profile=NOT_MODIFIED,
        **extra_fields,
    )


def resolve(spark, records):
    parsed_df = parse_records(
        create_small_dataframe(
            spark, [(record,) for record in records], "record binary"
        )
    )
    extra_columns = ["capture", "revisit", "outcome", "canonical_url", "row"]
    return resolve_revisits(
        parsed_df.selectExpr("*", *(f"1 AS {name}" for name in extra_columns))
    )


def test_read_warc_preserves_payloads(spark, tmp_path):
    inner_record = make_response_record("inner", 0)
    edge_case_payloads = {
        "nested": inner_record + inner_record,
        "bytes": bytes(range(256)) * 4000,
        "empty": b"",
    }
    gzipped_records = (
        gzip.compress(make_response_record(name, 0, payload=body))
        for name, body in edge_case_payloads.items()
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzipped_records))
    plain_payloads = {f"p{n}": b"x" * n for n in range(200)}
    (tmp_path / "b.warc").write_bytes(
        b"".join(
            make_response_record(name, 0, payload=body)
            for name, body in plain_payloads.items()
        )
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = collect_sorted_rows(
            read_warc(spark, str(tmp_path)), "record_id", "payload", "is_truncated"
        )
    assert actual == sorted(
        (name, body, False)
        for name, body in (edge_case_payloads | plain_payloads).items()
    )


def test_nested_archive_stays_intact_across_input_splits(spark, tmp_path):
    archive = b"".join(make_response_record(f"inner{n}", 0) for n in range(100))
    outer_records = make_response_record(
        "served", 0, payload=archive
    ) + make_warc_record("stored", "resource", archive)
    (tmp_path / "a.warc").write_bytes(outer_records + make_response_record("last", 0))
    (tmp_path / "b.warc").write_bytes(
        b"".join(make_response_record(f"p{n}", 0) for n in range(50))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = collect_sorted_rows(
            read_warc(spark, str(tmp_path)), "record_id", "payload", "is_truncated"
        )
    payloads = dict.fromkeys(["last", *(f"p{n}" for n in range(50))], b"body")
    payloads |= {"served": archive, "stored": archive}
    assert actual == sorted((name, body, False) for name, body in payloads.items())


def test_canonicalizes_urls(spark):
    canonical_by_url = {
        "HTTP://Example.ORG:80": "http://example.org/",
        " https://Me@example.org:443/A/#x": "https://Me@example.org/A/",
        "https://example.org:80/a/./b/../../../c//d/..": "https://example.org:80/c//",
        "http://example.org/%7e%41%2f%c3%a9%zz": "http://example.org/~A%2F%C3%A9%zz",
        "http://example.org?b=2&utm_source=x&a=9&&b=1": "http://example.org/?a=9&b=2&b=1",
        "http://example.org/?gclid=1": "http://example.org/",
        "http://example.org/?q=why?": "http://example.org/?q=why?",
        "dns:example.org": "dns:example.org",
        "": "",
        None: None,
    }
    urls_df = create_small_dataframe(
        spark, [(url,) for url in canonical_by_url], "url string"
    )
    assert dict(add_canonical_url(urls_df).collect()) == canonical_by_url


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Vary: old",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Connection: close",
        "VARY: x,\r\n y",
        "Vary: z",
    ]
    records = [
        make_response_record("full", 0, *original_headers),
        make_revisit_record("again", 1, *revisit_headers, url=f"<{URL}#top>"),
    ]
    [row] = resolve(spark, records).collect()
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "full", b"body")
    assert [": ".join(header) for header in row.headers] == [
        *["content-length: 4", "set-cookie: a", "set-cookie: b"],
        *['etag: W/"1"', "vary: x, y", "vary: z"],
    ]


def test_cache_validators_determine_outcome(spark):
    records = [
        make_response_record("bare", 0),
        make_revisit_record("neither has one", 1),
        make_response_record(
            "full", 2, "ETag: a", "Last-Modified: Mon", Payload_Digest="sha1:A"
        ),
        make_response_record("error", 3, "ETag: b", status=500),
        make_response_record("cut", 3, "ETag: b", Truncated="length"),
        make_revisit_record("tag outranks date", 4, "ETag: a", "Last-Modified: Tue"),
        make_revisit_record("other tag", 4, "ETag: b", "Last-Modified: Mon"),
        make_response_record(
            "plain 304", 4, "Last-Modified: Mon", status=304, payload=b""
        ),
        make_revisit_record("other digest", 4, "ETag: a", Payload_Digest="sha1:B"),
        make_warc_record(
            "by record id", "revisit", b"", 4, Profile=NOT_MODIFIED, Refers_To="full"
        ),
        make_revisit_record("says nothing", 4),
    ]
    assert collect_sorted_rows(
        resolve(spark, records), "record_id", "outcome", "payload"
    ) == [
        ("by record id", "resolved", b"body"),
        ("neither has one", "resolved", b"body"),
        ("other digest", "mismatch", None),
        ("other tag", "mismatch", None),
        ("plain 304", "resolved", b"body"),
        ("says nothing", "unvalidated", None),
        ("tag outranks date", "resolved", b"body"),
    ]


def test_revisits_resolve_to_latest_prior_response(spark):
    rng = random.Random(0)
    urls = [URL] * 5 + [f"{URL}{n}" for n in range(5)]
    responses = {(rng.randrange(0, 900, 10), rng.choice(urls)) for _ in range(40)}
    revisits = [(rng.randrange(0, 900, 10), rng.choice(urls)) for _ in range(300)]
    records = [
        make_response_record(f"{minute}{url}", minute, url=url)
        for minute, url in responses
    ]
    records += [
        make_revisit_record(f"{n:03}", minute, url=url)
        for n, (minute, url) in enumerate(revisits)
    ]

    def get_latest_response_id(revisit_minute, url):
        prior_minutes = [
            minute
            for minute, response_url in responses
            if response_url == url and minute < revisit_minute
        ]
        return f"{max(prior_minutes)}{url}" if prior_minutes else None

    assert collect_sorted_rows(resolve(spark, records), "record_id", "original_id") == [
        (f"{n:03}", get_latest_response_id(*revisit))
        for n, revisit in enumerate(revisits)
    ]


def test_unreferenced_payloads_are_pruned_by_semi_join_on_precomputed_key(
    spark, capsys
):
    plan = physical_plan(
        resolve(
            spark, [make_response_record("full", 0), make_revisit_record("again", 1)]
        ),
        capsys,
    )
    assert "BroadcastHashJoin LeftSemi" in plan
    assert re.search(r"Left keys \[1]: \[xxhash64\(capture#", plan)


def test_handles_malformed_and_duplicate_records(spark):
    body = b"\xff" * 3_000_000
    records = [None, b"", b"junk\xff", make_response_record("cut short", 1)[:-7]]
    records += [make_response_record(None, 0, payload=body)] * 2 + [
        make_revisit_record("twice", 2)
    ] * 2
    records += [
        make_revisit_record("no url", 2, url=None),
        make_revisit_record("no time", 2, Date="yesterday noon"),
    ]
    assert collect_sorted_rows(
        resolve(spark, records), "record_id", "outcome", "payload"
    ) == [
        ("no time", "no_original", None),
        ("no url", "no_original", None),
        *[("twice", "resolved", body)] * 2,
    ]
    assert resolve(spark, []).count() == 0
