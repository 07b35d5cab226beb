import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeload.llm import simple8b
from lakeload.llm.token_files import decode_segment, read_tokens, write_tokens
from lakeload.llm.tokens import WordEncoder
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

RARE_SPACES = map(chr, (0x1C, 0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000))
EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t.,'!é漢😀",
    *RARE_SPACES,
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_matches_full_text_tokenization(tokenizer_dir, file):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    encoder = WordEncoder(
        (tokenizer_dir / file).read_text(encoding="utf-8"), cache_bytes=10_000
    )
    for _ in range(5):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


runs = st.tuples(
    st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.integers(1, 500),
)


@settings(max_examples=150)
@given(st.lists(runs, max_size=12), st.integers(0, 3000), st.integers(0, 3000))
def test_simple8b_round_trips_any_range(value_runs, start, stop):
    values = np.array(
        [value for value, run_length in value_runs for _ in range(run_length)],
        np.uint64,
    )
    first, second = simple8b.split_streams(
        np.concatenate([simple8b.encode(values)] * 2)
    )
    assert simple8b.decode(first).tolist() == values.tolist()
    assert simple8b.decode(second, start, stop).tolist() == values[start:stop].tolist()


@pytest.mark.parametrize("selector", [0, *range(2, 16)])
def test_simple8b_selector_matches_bit_width(selector):
    stream = simple8b.encode(
        np.full(simple8b.BLOCK, 2 ** simple8b.WIDTHS[selector] - 1, np.uint64)
    )
    assert stream[:4].tolist() == [
        simple8b.BLOCK,
        0,
        0,
        -(-simple8b.BLOCK // simple8b.COUNTS[selector]),
    ]
    assert stream[4] >> 60 == selector


def test_simple8b_escapes_values_over_60_bits():
    stream = simple8b.encode(np.array([5, 2**63, 2**60 - 1], np.uint64))
    assert stream[1] == 1 and stream[-2:].tolist() == [1, 2**63]


def test_token_files_round_trip_in_doc_id_order(spark, vocabulary, ids_of, tmp_path):
    rng = random.Random(2)
    rows = [
        (n * 7 % 300, generate_prose(rng, rng.randint(0, 200))) for n in range(300)
    ] + make_edge_case_rows()
    output_dir = tmp_path / "token files"
    write_tokens(
        documents(spark, rows), vocabulary, str(output_dir), segment_bytes=5000
    )
    token_rows = sorted(
        read_tokens(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, ids_of(text)) for doc_id, text in rows), key=str
    )
    assert [row.start for row in token_rows] == np.cumsum(
        [0, *(row.n_tokens for row in token_rows[:-1])]
    ).tolist()
    assert [row.doc_id for row in token_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    entry = spark.read.parquet(str(output_dir / "manifest")).orderBy("start").first()
    assert (
        decode_segment((output_dir / entry.file).read_bytes()[: entry.size])[1]
        .tobytes()
        .startswith(token_rows[0].ids)
    )


def test_ignores_orphan_files_and_detects_corruption(spark, vocabulary, tmp_path):
    output_dir = tmp_path / "tokens"
    write_tokens(documents(spark, [(1, "Some text.")]), vocabulary, str(output_dir))
    (file,) = output_dir.glob("*.s8b")
    (output_dir / "part-000000-lost.s8b").write_bytes(file.read_bytes())
    assert read_tokens(spark, str(output_dir)).count() == 1
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), vocabulary, str(output_dir))

    # Simulate corruption by overwriting the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="is damaged"):
        read_tokens(spark, str(output_dir)).collect()


def test_empty_corpus_round_trips(spark, vocabulary, tmp_path):
    write_tokens(documents(spark, []), vocabulary, str(tmp_path / "tokens"))
    assert read_tokens(spark, str(tmp_path / "tokens")).isEmpty()
