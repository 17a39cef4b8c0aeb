import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import range_coder as R
from ledgerlens.llm import token_files as T
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("size", [1, 63, 64, 16384, 16385, 65536, 200_001])
def test_coded_ids_come_back_from_any_mix_of_blocks(size):
    draw = np.random.default_rng(size)
    for ids in (draw.zipf(1.3, size) % 50_000, np.zeros(size, np.int64), draw.integers(0, 9, size) ** 5):
        distinct, counts = np.unique(ids, return_counts=True)
        shares = R.share_out(counts)
        assert shares.sum() == 1 << R.SCALE and shares.min() > 0
        table = R.make_table(distinct, shares)
        blocks = R.encode(ids, table)
        assert np.array_equal(np.concatenate(R.decode(blocks, table)), ids)
        assert np.array_equal(R.decode(blocks[-1:], table)[0], ids[(len(blocks) - 1) * R.BLOCK :])
        last = blocks[-1]
        later = last._replace(size=last.size - R.SEGMENT, states=last.states[1:], places=last.places[1:])
        if later.size > 0:  # from the second checkpoint on
            assert np.array_equal(R.decode([later], table)[0], ids[(len(blocks) - 1) * R.BLOCK + R.SEGMENT :])


def test_common_ids_take_less_room():
    ids = np.where(np.random.default_rng(1).random(100_000) < 0.99, 7, 300)
    table = R.make_table(np.array([7, 300]), R.share_out(np.array([99_000, 1_000])))
    assert sum(b.words.nbytes for b in R.encode(ids, table)) < 100_000 * 0.09 / 8


def test_files_hold_the_ids_of_every_text_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [prose(i, 400 * i) for i in range(20)] + ["again " * 3] * 5 + [prose(7, 150_000)] + [prose(8, 10)]
    ids = [None, *range(100, 100 + len(texts) - 1)]
    folder = str(tmp_path / "tokens")
    T.write_tokens(documents(spark, texts, ids).withColumn("tokens", F.lit("clash")), path, folder)
    want, start = {}, 0
    for i, text in zip(ids, texts):
        tokens = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want[i] = (start, len(tokens), zlib.crc32(tokens)), tokens.tolist()
        start += len(tokens)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in T.read_documents(spark, folder).collect()} == {i: w[0] for i, w in want.items()}
    pieces = {i: [] for i in ids}
    for r in sorted(T.read_pieces(spark, folder).collect(), key=lambda r: r.place):
        assert len(pieces[r.id]) == r.place
        pieces[r.id] += r.tokens
    assert pieces == {i: w[1] for i, w in want.items()}


def test_rows_of_one_id_empty_tables_and_damaged_blocks(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    T.write_tokens(documents(spark, ["a b c", None, "a b c"], ids=[5, 5, 5]), path, str(tmp_path / "tied"))
    got = sorted((r.start, r.n_tokens) for r in T.read_documents(spark, str(tmp_path / "tied")).collect())
    assert sorted(n for _, n in got) == [1, 4, 4] and [s for s, _ in got] == [0, got[0][1], got[0][1] + got[1][1]]
    T.write_tokens(documents(spark, []), path, str(tmp_path / "empty"))
    assert T.read_documents(spark, str(tmp_path / "empty")).count() == 0

    spark.read.parquet(str(tmp_path / "tied/table")).write.parquet(str(tmp_path / "damaged/table"))
    # A checksum changed on purpose, as a damaged file would have it.
    spark.read.parquet(str(tmp_path / "tied/blocks")).withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "damaged/blocks"))
    with pytest.raises(Exception, match="checksum"):
        T.read_documents(spark, str(tmp_path / "damaged")).collect()
