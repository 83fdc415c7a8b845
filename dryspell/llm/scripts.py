"""Unicode script detection by code point range."""

import numpy as np

# Maps the first code point of each range of Unicode blocks to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0700: "other",
    0x0750: "arabic",
    0x0780: "other",
    0x08A0: "arabic",
    0x0900: "devanagari",
    0x0980: "bengali",
    0x0A00: "gurmukhi",
    0x0A80: "gujarati",
    0x0B00: "oriya",
    0x0B80: "tamil",
    0x0C00: "telugu",
    0x0C80: "kannada",
    0x0D00: "malayalam",
    0x0D80: "sinhala",
    0x0E00: "thai",
    0x0E80: "lao",
    0x0F00: "tibetan",
    0x1000: "myanmar",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "ethiopic",
    0x13A0: "other",
    0x1780: "khmer",
    0x1800: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD800: "other",
    0xF900: "han",
    0xFB00: "other",
    0xFB50: "arabic",
    0xFF00: "latin",
    0xFF66: "kana",
    0xFFA0: "other",
    0x20000: "han",
}

SCRIPTS = tuple(dict.fromkeys(_SCRIPT_RANGES.values()))

_RANGE_STARTS = np.array(list(_SCRIPT_RANGES))
_RANGE_SCRIPT_IDS = np.array([SCRIPTS.index(name) for name in _SCRIPT_RANGES.values()])


def get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the index in ``SCRIPTS`` of each letter's script."""
    return _RANGE_SCRIPT_IDS[_RANGE_STARTS.searchsorted(code_points, "right") - 1]
