"""Tests for splitting files into records in bounded memory. All corrupt content is synthetic."""

import gzip
import json
import tracemalloc
from datetime import datetime
from itertools import chain, repeat

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgepulse.plans.loading import rebuild_table, restore_table
from forgepulse.sources import splitting
from forgepulse.sources.snapshots import read_array_files, scan_array_files
from forgepulse.sources.splitting import array_items, gzip_lines
from tests.support import (
    json_array,
    get_last_execution_id,
    get_plans_since,
    raw_event,
    collect_tuples,
)

hypothesis_settings = settings(
    suppress_health_check=list(HealthCheck), deadline=None, max_examples=400
)

json_values = st.recursive(
    st.none() | st.integers() | st.text('\\",[]{}é \n', max_size=5),
    lambda children: st.lists(children)
    | st.dictionaries(st.text('\\"}', max_size=2), children),
    max_leaves=8,
)


def split(splitter, content, block_size):
    """Feed content to the splitter in blocks and return the records, or None if it is corrupt."""
    blocks = (
        content[start : start + block_size]
        for start in range(0, len(content), block_size)
    )
    try:
        return [
            record for records in splitter(blocks) for record in records.to_pylist()
        ]
    except splitting._CorruptFileError:
        return None


def try_parse_json(texts):
    try:
        return [json.loads(text) for text in texts]
    except (TypeError, ValueError):
        return None


@hypothesis_settings
@given(st.lists(json_values), st.sampled_from([None, 0, 2]), st.integers(1, 40))
def test_array_items_round_trips_for_any_indent_and_block_size(
    values, indent, block_size
):
    content = f" {json.dumps(values, indent=indent, ensure_ascii=False)}\n".encode()
    assert try_parse_json(split(array_items, content, block_size)) == values


@hypothesis_settings
@given(st.sampled_from(["", "["]), st.text('[]{},"\\ 1', max_size=8), st.integers(1, 9))
def test_file_is_valid_iff_it_parses_as_json_array(prefix, body, block_size):
    for content in (f"{prefix}{body}".encode(), f"{prefix}{body}]".encode()):
        [parsed] = try_parse_json([content]) or [None]
        expected = parsed if isinstance(parsed, list) else None
        assert try_parse_json(split(array_items, content, block_size)) == expected


@hypothesis_settings
@given(st.lists(st.text("ab\n", max_size=9), min_size=1), st.integers(1, 60))
def test_gzip_lines_reads_across_member_and_block_boundaries(texts, block_size):
    content = b"".join(gzip.compress(text.encode()) for text in texts)
    assert (
        split(gzip_lines, content, block_size) == "".join(texts).encode().splitlines()
    )
    assert split(gzip_lines, content[:-1], block_size) is None


def test_peak_memory_is_bounded_for_large_files():
    array_block, lines_block = (
        f"{raw_event()}{delimiter}".encode() * 5000 for delimiter in ",\n"
    )
    large_files = {
        array_items: chain([b"["], repeat(array_block, 200), [b"0]"]),
        gzip_lines: [gzip.compress(lines_block) * 200 + gzip.compress(b"0")],
    }
    for splitter, blocks in large_files.items():
        tracemalloc.start()
        assert sum(map(len, splitter(blocks))) == 1_000_001
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 20 * len(array_block)


def test_unclosed_bracket_raises_without_buffering_entire_file():
    infinite_blocks = chain([b'[{"id": 1, '], repeat(f"{raw_event()},".encode() * 5000))
    with pytest.raises(splitting._CorruptFileError, match="does not end"):
        list(array_items(infinite_blocks))


def test_scan_preserves_order_and_text_when_file_exceeds_partition_size(
    spark, tmp_path
):
    elements = [
        raw_event(id=n, payload={"text": '}\\",]', "x": 1e-7}) for n in range(20_000)
    ]
    (tmp_path / "events_20240310_023000.json").write_text(json_array(*elements, "1.10"))
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    scanned_df = scan_array_files(spark, str(tmp_path))
    assert collect_tuples(scanned_df, "position", "line") == list(
        enumerate([*elements, "1.10"], start=1)
    )
    assert scanned_df.first()[:2] == (
        "events_20240310_023000.json",
        datetime(2024, 3, 10, 2, 30),
    )


@pytest.mark.parametrize("streams", [True, False])
def test_restore_skips_corrupt_files_without_shuffling_or_writing_file_bodies(
    spark, table, output, tmp_path, streams
):
    base_json = json_array(raw_event(id="lost"), raw_event(id="kept", type="lost"))
    corrupt = [
        base_json[:-1],
        f"{base_json}}}",
        f"{base_json}{base_json}",
        f"{base_json[:-1]}, oops]",
        raw_event(),
        " ",
    ]
    valid = [json.dumps([json.loads(raw_event(id="kept")), None], indent=2), "[ ]"]
    folder = tmp_path / "saved"
    folder.mkdir()
    file_names = [f"events_20240401_00000{n}.json" for n in range(7)] + ["undated.json"]
    for name, body in zip(file_names, valid + corrupt):
        (folder / name).write_text(body)

    last_execution_id = get_last_execution_id(spark)
    if streams:
        result = restore_table(str(folder), table, output)
    else:
        result = rebuild_table(read_array_files(spark, str(folder)), table, output)
    [scan_plan] = [
        plan
        for plan in get_plans_since(spark, last_execution_id)
        if "Scan text" in plan
    ]
    assert (
        "Exchange" not in scan_plan
        and "body" not in scan_plan.rpartition("InsertInto")[2]
    )
    assert result.outcomes == {"kept": 1, "missing_field": 1}
    assert collect_tuples(table.read(), "event_id", "event_type") == [
        ("kept", "PushEvent")
    ]
    assert sorted(collect_tuples(output.read("damaged_files"), "file_name")) == [
        (n,) for n in file_names[2:]
    ]


def test_zero_byte_snapshot_is_reported_as_corrupt(table, output, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/events_20240401_000000.json").touch()
    assert restore_table(str(tmp_path / "saved"), table, output).outcomes == {}
    assert collect_tuples(output.read("damaged_files"), "file_name") == [
        ("events_20240401_000000.json",)
    ]
