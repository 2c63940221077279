"""Token ids against the public tokenizer libraries, and round trips through files."""

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from flowlens.llm.bpe import RankTable, decode_ids, encode_texts, load_ranks
from flowlens.llm.pieces import SPLIT_PATTERN
from flowlens.llm.token_files import LibraryEncoder, TokenFile, read_token_files, write_token_files


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return load_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def test_perfect_hash_knows_exactly_the_vocabulary(ranks):
    table = RankTable(ranks)
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert table.get(b"not in the vocabulary") == -1
    assert len(table.tokens) == len(ranks) and None not in table.tokens


def test_ids_match_and_decode(docs, texts, ranks):
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == known.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id].encode()
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_token_files(spark, docs, texts, tokenizer_dir, scratch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    known = Tokenizer.from_str(definition)
    known.encode_special_tokens = True
    manifest = write_token_files(docs, definition, scratch, end_id=0, shards=3)
    assert manifest.count() > 1
    found = {r.doc_id: r for r in read_token_files(spark, manifest, scratch).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*known.encode(texts[i], add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == ids
        start += len(ids)
    first = manifest.orderBy("shard").first()
    assert TokenFile(f"file://{scratch}", first.file).document(0).tolist() == [0]
    with pytest.raises(KeyError):
        TokenFile(f"file://{scratch}", first.file).document(999)
    assert write_token_files(docs.limit(0), definition, f"{scratch}/empty").count() == 0


def test_recurring_pieces_stay_known_when_memory_is_full(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = LibraryEncoder(source.read())
    first = encoder.encode(["a cat sat on a mat"])
    encoder.known.limit = len(encoder.known)
    asked, encode = [], encoder._encode
    encoder._encode = lambda texts: asked.extend(texts) or encode(texts)
    again, other = encoder.encode(["a cat sat on a mat", "a cat ran"])
    assert again == first[0] and "".join(asked) == " ran" and " mat" in encoder.known
    assert np.frombuffer(other, "<i4").tolist() == encoder.tokenizer.encode("a cat ran", add_special_tokens=False).ids
