"""Convert texts to token ids within a task, encoding each distinct word only once."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A plain word is Latin-1 letters, then any punctuation not used in contractions or special tokens.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,.:;?'
# A tokenizer sensitive to case, whitespace or word order encodes this differently word by word.
_PROBE = "The  cat's\tHAT, the Cat. It's 12.5%!\nÜber déjà vu; wordsmithery?!\" x:y"


def id_format(tokenizer: Tokenizer) -> str:
    """Return the ``array``/NumPy type code of the narrowest unsigned type that fits every id."""
    return "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"


class Encoder:
    """Encodes texts to token ids, packed as binary values.

    Word-by-word encoding is many times faster, and gives the same ids if the tokenizer ignores case
    and whitespace and splits punctuation from letters. Other tokenizers fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.format = id_format(self._tokenizer)
        self._by_word = False
        if (pre_tokenizer := self._tokenizer.pre_tokenizer) is not None:
            self._spelling = {
                ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in _LETTERS
            }
            probe = pa.array([_PROBE])
            self._by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array, suffix_ids: Iterable[int] = ()) -> pa.Array:
        """Encode each text without adding special tokens, then append ``suffix_ids``."""
        ids = self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        return pc.binary_join_element_wise(ids, self._pack([suffix_ids])[0], b"")

    def _pack(self, id_lists: Iterable[Iterable[int]]) -> pa.Array:
        return pa.array(
            [array(self.format, ids).tobytes() for ids in id_lists], pa.binary()
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return self._pack(
            encode(text, add_special_tokens=False).ids for text in _strings(texts)
        )

    def _encode_letters(self, stems: pa.Array) -> pa.Array:
        """Apply merges directly, as lowercase letters need no normalisation or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        mapped_stems = (
            stem if stem.isascii() else stem.translate(char_map)
            for stem in _strings(stems)
        )
        return self._pack(
            [token.id for token in tokenize(stem)] for stem in mapped_stems
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        def encode_unique_words(words: pa.Array) -> pa.Array:
            is_plain = pc.match_substring_regex(
                words, rf"\A[{_LETTERS}]+[{_PUNCTUATION}]*\z"
            )
            stems = pc.utf8_lower(
                pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
            )
            remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
            return pc.binary_join_element_wise(
                _encode_distinct(self._encode_letters, stems),
                _encode_distinct(self._encode_whole, remainders),
                b"",
            )

        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(encode_unique_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _strings(values: pa.Array) -> Iterable[str]:
    return values.to_numpy(zero_copy_only=False)
