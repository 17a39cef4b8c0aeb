import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_pieces_rebuild_every_document_and_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [prose(i, 5 + 9 * i) for i in range(40)]
    rows = packing.pack_documents(documents(spark, texts), path, max_tokens=128, group_pieces=30).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [ids[k : k + 128] for k in range(0, len(ids), 128)]
        got = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in got] == \
            [(k, 128 * k, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cuts)]
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128


def test_two_pieces_replace_the_shortest_where_they_fit_more_tightly():
    sequence, _ = packing.best_two_fit(np.array([60, 30, 20, 19]), 100)
    assert len(set(sequence[[0, 2, 3]].tolist())) == 1 and sequence[1] != sequence[0]


def test_packing_is_tight():
    lengths = np.random.default_rng(2).integers(1, 2049, 5000)
    sequence, offset = packing.best_two_fit(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_empty_table_and_repeated_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(documents(spark, []), path).count() == 0
    rows = packing.pack_documents(documents(spark, ["a b"] * 3, ids=[1, 1, None]), path).collect()
    assert sorted(r.offset for r in rows) == [0, 3, 6]


def test_texts_are_encoded_a_megabyte_at_a_time():
    class OneIdPerByte:
        most = 0

        def encode(self, texts):
            data = [t.encode() for t in texts.to_pylist()]
            self.most = max(self.most, sum(map(len, data)))
            return np.frombuffer(b"".join(data), np.uint8).astype(np.uint32), np.cumsum([0, *map(len, data)])

    encoder = OneIdPerByte()
    batch = pa.record_batch({"id": list(range(300)), "text": ["x" * 10_000] * 300})
    pieces = pa.Table.from_batches(packing.cut_batch(batch, encoder, 4096, 7))
    assert encoder.most <= 1 << 20
    assert pieces["id"].to_pylist() == [i for i in range(300) for _ in range(3)]
    assert pieces["length"].to_pylist() == [4096, 4096, 1809] * 300
    assert pieces["row"].to_pylist() == list(range(7, 907))
