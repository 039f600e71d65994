"""Batch encoding of texts into token ids using a public tokenizer file."""

import codecs
import functools
import hashlib
import itertools
import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from inventmap.llm import ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger chunks contain more duplicate words, which reduces tokenizer work.
TOKENIZER_CHUNK_BYTES = 2 << 20

# A worker clears its fragment cache once it exceeds this many fragments or token ids.
_REMEMBERED_FRAGMENTS = 1 << 20
_MAX_CACHED_IDS = 1 << 23
_FRAGMENTS_PER_CALL = 64

# Latin letters with an optional leading space, which the byte-level BPE pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ʯ]*$"

# Encodes texts into a flat array of token ids and the offset of each text in that array.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with tasks so that executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece.

        Defaults to :data:`DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if file.suffix not in libraries:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer file")
        return cls(libraries[file.suffix], file.read_bytes())

    def version(self) -> str:
        """Return a digest of the file contents and the tokenizer library's name and version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()[:32]

    @functools.lru_cache(maxsize=1)
    def encoder(self) -> Encoder:
        """Return the encoder, loaded once per worker, with special tokens, truncation and padding disabled."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _flatten(
                [processor.encode(text) for text in texts.to_pylist()]
            )
        # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if FragmentEncoder.suits(tokenizer):
            return FragmentEncoder(tokenizer)
        return lambda texts: _flatten(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = ragged.lengths_to_offsets([len(ids) for ids in id_lists])
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), "<u4", offsets[-1]),
        offsets,
    )


class FragmentEncoder:
    """Caching wrapper for a byte-level BPE tokenizer that encodes each distinct word only once.

    These tokenizers never merge across a boundary from a visible character to whitespace, or from a letter
    or digit to punctuation. Texts are split at those boundaries, and the fragments' ids are concatenated.
    Fragments that are plain words skip pre-tokenization and go directly to the BPE model.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._bare_model = tokenizers.Tokenizer(tokenizer.model)
        self._byte_letters = _byte_letters()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        alphanumeric = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        boundaries = np.zeros((256, 256), bool)
        boundaries[np.ix_(alphanumeric + punctuation, list(b" \t\r\n"))] = True
        boundaries[np.ix_(alphanumeric, punctuation)] = True
        for token in tokenizer.get_added_tokens_decoder().values():
            for pair in itertools.pairwise(token.content.encode()):
                boundaries[pair] = False
        self._borders = boundaries.ravel()
        self._forget()

    @staticmethod
    def suits(tokenizer: tokenizers.Tokenizer) -> bool:
        """Return whether the tokenizer is plain byte-level BPE, so splitting its input cannot change its output."""
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        return (
            tokenizer.normalizer is None
            and settings.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None
                for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
            and all(
                token.content.isascii()
                and not (
                    token.lstrip
                    or token.rstrip
                    or token.single_word
                    or re.match(_PLAIN_WORD_PATTERN, token.content)
                )
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, text_offsets = self._cut(texts)
        dict_array = fragments.dictionary_encode()
        cache_indices = self._entries(dict_array.dictionary)
        encoded = (
            pa.LargeListArray.from_arrays(self._offsets, self._ids)
            .take(cache_indices)
            .take(dict_array.indices)
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_starts = ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._borders[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
        is_boundary[2:-1] |= (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[2:] == ord(" "))
        )
        is_boundary[text_starts] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        return ragged.binary_array(data, fragment_offsets), np.searchsorted(
            fragment_offsets, text_starts
        )

    def _entries(self, unique_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any misses."""
        if len(self._known) > _REMEMBERED_FRAGMENTS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        # Look up the cached fragments in the input, so that no hash table has to persist between calls.
        input_indices = pc.index_in(self._known, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        uncached_strings = unique_fragments.take(misses).cast(pa.string())
        is_word = pc.match_substring_regex(
            uncached_strings, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words, non_words = (
            unique_fragments.take(misses[mask]) for mask in (is_word, ~is_word)
        )

        byte_level_words = [
            codecs.charmap_decode(word, "strict", self._byte_letters)[0]
            for word in _as_list(words)
        ]
        cache_indices[misses[is_word]] = self._remember(
            words, _ids_of_fragments(self._bare_model, byte_level_words)
        )
        decoded = _as_list(non_words.cast(pa.string()))
        cache_indices[misses[~is_word]] = self._remember(
            non_words, _ids_of_fragments(self._tokenizer, decoded)
        )
        return cache_indices

    def _remember(self, fragments: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Cache fragments and return their cache indices. The flat ``ids`` array is split by fragment byte length."""
        start_index = len(self._known)
        byte_ends = np.cumsum(pc.binary_length(fragments).to_numpy(), dtype=np.int64)
        token_ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), byte_ends) + 1
        self._offsets = np.concatenate((self._offsets, len(self._ids) + token_ends))
        self._ids = np.concatenate((self._ids, ids))
        self._known = pa.concat_arrays([self._known, fragments.cast(self._known.type)])
        return np.arange(start_index, len(self._known))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, "<u4")


def _byte_letters() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest sequentially from U+0100."""
    alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    fallback_code_points = itertools.count(0x100)
    return "".join(
        chr(byte if chr(byte) in alphabet else next(fallback_code_points))
        for byte in range(256)
    )


def _ids_of_fragments(
    tokenizer: tokenizers.Tokenizer, fragments: list[str]
) -> np.ndarray:
    batches = (
        fragments[i : i + _FRAGMENTS_PER_CALL]
        for i in range(0, len(fragments), _FRAGMENTS_PER_CALL)
    )
    encode = functools.partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    return _flatten([encode([batch])[0].ids for batch in batches])[0]


def _as_list(fragments: pa.Array) -> list:
    """Convert to a Python list via NumPy, which is ten times faster than ``to_pylist`` for short values."""
    return fragments.to_numpy(zero_copy_only=False).tolist()
