"""Encode text with a ``tokenizers`` file, using the fastest backend that gives identical ids."""

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside these stable Unicode blocks (Latin, Greek, Cyrillic, punctuation, kana, common CJK), the
# backends may split text differently because they may use different Unicode versions.
_FAST_PATH_UNSAFE_PATTERN = re.compile(
    r"[^\u0000-\u052f\u1e00-\u206f\u20ac\u3000-\u30ff\u4e00-\u9fa5]"
)
# tiktoken's regex engine overflows its stack on runs of about a million characters.
_MAX_FAST_PATH_CHARS = 500_000
# Pre-tokenization always splits before a space followed by a non-whitespace character. Chunking a
# long text at these boundaries gives the same ids with bounded memory.
_SAFE_SPLIT_PATTERN = re.compile(r" (?=\S)")
_CHUNK_CHARS = 100_000


class Encoder:
    """An encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE vocabularies use ``tiktoken`` as a fast path, at a quarter of the CPU time.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._general: Tokenizer | None = None
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        ranks = _build_merge_ranks(config)
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids for the full text."""
        chunks, start = [], 0
        while self._fast and (
            boundary := _SAFE_SPLIT_PATTERN.search(text, start + _CHUNK_CHARS)
        ):
            chunks.append(self._encode(text[start : boundary.start()]))
            start = boundary.start()
        return np.concatenate([*chunks, self._encode(text[start:])])

    def _encode(self, text: str) -> np.ndarray:
        if self._fast and self._is_ordinary(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = Tokenizer.from_str(self._json)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _is_ordinary(self, text: str) -> bool:
        return (
            len(text) <= _MAX_FAST_PATH_CHARS
            and (text.isascii() or not _FAST_PATH_UNSAFE_PATTERN.search(text))
            and not any(token in text for token in self._added_tokens)
        )


def _build_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    base_tokens = [token for token in vocab if len(token) == 1]
    if len(base_tokens) != 256 or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in base_tokens + merged_tokens
    }
