import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tests.llm.brute_force import encode_with_library, packed, get_vocabulary_path


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER_FILE, queries.WORD_TOKENIZER_FILE]
)
def test_word_splitting_and_cache_eviction_preserve_token_ids(
    odd_texts, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    alphabet = "aabs'ASIJ1   \n\n\t.,<!_\u0338\u0307\u030cΣé\xa0\u2003\u2029\u3000\x85\x1c\u0301😀"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(6000)
    ]
    encoder = tokenizing.CachingWordEncoder(
        Path(get_vocabulary_path(name)).read_text(encoding="utf-8")
    )
    assert (encoder.cuts_words, encoder.folds_words) == (
        True,
        name == queries.WORD_TOKENIZER_FILE,
    )
    for texts in (
        [None],
        [""],
        odd_texts,
        random_texts[:2000],
        random_texts[1000:],
        odd_texts,
    ):
        expected = [packed(ids[:-1]) for ids in encode_with_library(name, texts)]
        assert (
            encoder.encode(pa.array(["x", *texts], pa.string())[1:]).to_pylist()
            == expected
        )


def test_skips_word_splitting_for_incompatible_tokenizer():
    tokenizer_config = json.loads(
        Path(get_vocabulary_path(queries.BYTE_TOKENIZER_FILE)).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokenizing.CachingWordEncoder(json.dumps(tokenizer_config))
    expected = (
        Tokenizer.from_str(json.dumps(tokenizer_config)).encode("one, two.\nthree").ids
    )
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["one, two.\nthree"])).to_pylist() == [
        packed(expected)
    ]
