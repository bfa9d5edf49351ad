from __future__ import annotations

import io
import random
import shutil
import zlib
from itertools import accumulate

import pytest
import zstandard

from retail_star.llm.jobs import BYTE_TOKENIZER, export_token_files
from retail_star.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from retail_star.llm.token_files import read_token_files, write_token_files
from retail_star.llm.tokenizing import bundled_tokenizer, pack_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    generate_prose,
    load_sample_texts,
    make_documents_with_bad_ids,
)
from tests.support import collect_sorted_rows, sample_dir

CONTENTS = {
    -5: b"",
    1: random.Random(1).randbytes(5000),
    2: b"short",
    1 << 40: random.Random(2).randbytes(2000),
}


@pytest.fixture
def packed():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=1000)
    for doc_id, content in CONTENTS.items():
        writer.add(doc_id, content)
    writer.finish()
    return stream.getvalue()


def expected_rows(texts):
    packed_ids = [
        pack_ids([*reference_token_ids(BYTE_TOKENIZER, texts[doc_id]), 2])
        for doc_id in sorted(texts)
    ]
    return list(
        zip(
            sorted(texts),
            accumulate((len(ids) // 4 for ids in packed_ids), initial=0),
            packed_ids,
        )
    )


def test_seekable_file_is_valid_zstandard_and_supports_per_document_reads(packed):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(packed, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(CONTENTS.values())
    reader = SeekableReader(io.BytesIO(packed))
    assert {
        doc_id: reader.read(index) for index, doc_id in enumerate(reader.doc_ids)
    } == CONTENTS


def test_corruption_is_detected_and_other_documents_remain_readable(packed):
    # Flip a bit in one byte to simulate corruption.
    reader = SeekableReader(
        io.BytesIO(packed[:500] + bytes([packed[500] ^ 1]) + packed[501:])
    )
    assert reader.read(2) == b"short"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(1)


@pytest.mark.parametrize("length", [0, 5, 3000, -1])
def test_truncated_file_is_rejected(packed, length):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(packed[:length]))


def test_edge_case_documents_round_trip_across_files_and_can_be_read_by_id(
    spark, tmp_path
):
    texts = [
        generate_prose(0, 120_000),
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 100) for seed in range(1, 30)),
    ]
    output_dir = tmp_path / "a corpus"
    tokenizer = bundled_tokenizer(BYTE_TOKENIZER)
    write_token_files(
        make_documents_with_bad_ids(spark, texts),
        str(output_dir),
        tokenizer,
        end_id=2,
        file_tokens=1000,
    )
    files = list(output_dir.glob("*/*.zst"))
    assert len(files) > 5
    # Simulate an orphaned file left by a task whose executor was lost.
    shutil.copy(files[0], files[0].with_name("tokens-abandoned.zst"))

    expected = expected_rows(dict(enumerate(texts)))
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected
    doc_ids_df = spark.sql("VALUES (-1), (1), (1), (20), (39), (40), (NULL)").toDF(
        "doc_id"
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir), doc_ids_df)
    ) == [expected[1], expected[20], expected[39]]

    write_token_files(make_documents(spark, []), str(output_dir), tokenizer)
    assert read_token_files(spark, str(output_dir)).count() == 0


def test_exported_checksums_match_reference_on_sample_data(spark, as_on_a_cluster):
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected_rows(load_sample_texts())
    ]
    assert (
        collect_sorted_rows(export_token_files(spark, sample_dir("sf0.001")))
        == expected
    )
