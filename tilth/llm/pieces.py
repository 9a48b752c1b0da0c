"""Pre-tokenization: split texts into the pieces within which BPE merges are applied."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A private-use code point, so it is not a letter, digit or whitespace in any Unicode version.
_PLACEHOLDER_CHAR = "\U0010fffd"


def _build_unsupported_char_class() -> str:
    """Build a character class of the letters and digits recognized by `regex` but not tiktoken."""
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    supported = set(bytes(probe.encode_ordinary(all_chars)).decode())
    unsupported = np.array(
        sorted(
            map(
                ord, {_PLACEHOLDER_CHAR, *regex.findall(pattern, all_chars)} - supported
            )
        )
    )
    runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


class PreTokenizer:
    """Applies a non-capturing pattern as tiktoken does, regardless of `regex`'s Unicode version."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._newer = _build_unsupported_char_class()

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, list[int]]:
        """Return the flattened pieces of all `texts` and each text's offsets into them."""
        pieces, offsets = [], [0]
        has_unsupported = pc.match_substring_regex(texts, self._newer).to_pylist()
        for text, needs_placeholders in zip(texts.to_pylist(), has_unsupported):
            if needs_placeholders:
                matches = self._pattern.finditer(
                    regex.sub(self._newer, _PLACEHOLDER_CHAR, text)
                )
                pieces += (text[match.start() : match.end()] for match in matches)
            else:
                pieces += self._pattern.findall(text, concurrent=False)
            offsets.append(len(pieces))
        return pa.array(pieces, pa.string()).cast(pa.binary()), offsets
