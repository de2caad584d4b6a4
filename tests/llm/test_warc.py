import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tests.frames import frame
from tests.llm.corpora import (
    sort_rows,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries
from vicinage.llm.warc import (
    chunk_pages,
    read_archives,
    summarize_records,
    write_archives,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "é𝒳 " + random_text(0, 40_000)
ROWS = [
    *((n, f"http://a.test/{n}", "<p>a third of the pages</p>") for n in range(20, 26)),
    (1, "http://a.test/long", LONG_TEXT),
    (2, "http://a.test/copy", LONG_TEXT),
    (3, None, None),
    (4, "http://a.test/\r\nWARC-Type: forged", ""),
    (5, "http://a.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "http://a.test/twice", "twice"),
    (6, "http://a.test/twice", "twice"),
    (None, "http://a.test/no-id", "twice"),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_summaries(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(row[0], (row[-1] or "").encode()) for row in rows]
    original_ids = {}
    for page_id, payload in sorted(payloads, key=lambda page: (page[0] is None, page)):
        original_ids.setdefault(payload, page_id)
    summaries = []
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= min_revisit_bytes and original_ids[payload] != page_id
        )
        type_and_original_id = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        summaries.append((page_id, len(payload), sha1(payload), *type_and_original_id))
    return sort_rows(summaries)


def collect_summaries(chunks) -> list[tuple]:
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    )
    return collect_sorted_tuples(summarize_records(chunks).select(*columns))


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_round_trip(spark, tmp_path, any_limits, min_revisit_bytes):
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, ROWS)).repartition(3)
    output_dir = str(tmp_path / "a b%20ü")
    write_stats = write_archives(
        chunk_pages(pages, min_revisit_bytes, chunk_bytes=1000), output_dir
    )
    assert sum(row.records for row in write_stats.collect()) == len(ROWS)
    chunks = read_archives(spark, output_dir, chunk_bytes=7001)
    assert collect_summaries(chunks) == reference_summaries(ROWS, min_revisit_bytes)

    payload = b""
    for chunk_no, chunk in enumerate(
        chunks.where("page_id = 1").orderBy("chunk_no").collect()
    ):
        payload += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            chunk_no,
            len(payload),
            sha1(payload),
        )
        assert len(chunk.data) <= 7001 and chunk.is_last == (
            payload == LONG_TEXT.encode()
        )
    assert payload == LONG_TEXT.encode()


def test_writes_standard_warc_format_and_refuses_to_overwrite(spark, tmp_path):
    chunks = chunk_pages(frame(spark, PAGES_SCHEMA, [(1, "http://a.test/x y", "hi")]))
    write_archives(chunks, str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    warc_header, http_header, payload, trailer = (
        gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n")
    )
    version, *lines = warc_header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, http_header[:15], payload, trailer) == (
        "WARC/1.1",
        "HTTP/1.1 200 OK",
        "hi",
        "",
    )
    assert (
        fields["WARC-Target-URI"] == "http://a.test/x%20y"
        and fields["WARC-Payload-Digest"] == f"sha1:{sha1(b'hi')}"
    )
    assert int(fields["Content-Length"]) == len(http_header) + 4 + 2
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(tmp_path))


def test_reads_third_party_archives_and_rejects_corrupt_ones(spark, tmp_path):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{sha1(b'hello')}\r\nContent-Length: 5"
    record = f"{header}\r\n\r\nhello\r\n\r\n".encode()
    # The last two files are deliberately corrupted.
    files = {
        "good": record * 2,
        "cut": record[:-7],
        "changed": record.replace(b"hello", b"jello"),
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc").write_bytes(content)
    assert (
        collect_summaries(read_archives(spark, f"{tmp_path}/good"))
        == [(None, 5, sha1(b"hello"), "resource", None)] * 2
    )
    for name, expected_error in [("cut", "cut short"), ("changed", "does not match")]:
        with pytest.raises(PythonException, match=expected_error):
            read_archives(spark, f"{tmp_path}/{name}").count()


def test_out_of_sequence_chunks_fail_without_partial_output(spark, tmp_path):
    chunks = chunk_pages(frame(spark, PAGES_SCHEMA, ROWS[:1]), chunk_bytes=4).where(
        "chunk_no != 2"
    )
    with pytest.raises(Exception, match="not together and in order"):
        write_archives(chunks, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_empty_table(spark, tmp_path):
    assert write_archives(
        chunk_pages(frame(spark, PAGES_SCHEMA, [])), f"{tmp_path}/new"
    ).isEmpty()
    assert not collect_summaries(read_archives(spark, f"{tmp_path}/new"))


def test_query_matches_brute_force(spark, data_dir):
    pages = run_reference_sql(data_dir, "SELECT page_id, html FROM pages")
    assert collect_sorted_tuples(
        queries.archive_round_trip(spark, data_dir)
    ) == reference_summaries(pages)
