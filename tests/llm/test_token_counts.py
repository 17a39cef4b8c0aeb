import os

from tokenizers import Tokenizer

from ledgerlens.llm import token_counts
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_counts_equal_the_tokenizer_and_only_new_texts_are_encoded(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    cache = str(tmp_path / "cache")
    texts = ODD_TEXTS + [prose(1, 2000)] * 4
    for more in ([], [prose(2, 50), "new"]):
        docs = documents(spark, texts + more)
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                       for i, t in enumerate(texts + more)}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts + more})


def test_counts_of_another_tokenizer_are_not_used(spark, tmp_path):
    cache, docs = str(tmp_path / "cache"), documents(spark, ["Some TEXT, 12345"])
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        want = len(Tokenizer.from_file(path).encode("Some TEXT, 12345", add_special_tokens=False))
        assert token_counts.count_tokens(docs, path, cache).first().n_tokens == want
    assert token_counts.count_tokens(documents(spark, []), path, cache).count() == 0
