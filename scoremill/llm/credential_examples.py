"""Synthetic credentials in common formats, used as training data when a corpus has no examples."""

import random
import string

_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_BASE64_URL = _BASE62 + "-_"

# A format is a sequence of literal strings and (alphabet, min length, max length) tuples.
COMMON_FORMATS = {
    "cloud_session_key": ("ASIA", (string.ascii_uppercase + string.digits, 16, 16)),
    "cloud_api_key": ("AIza", (_BASE64_URL, 35, 35)),
    "code_host_token": ("gh", ("pos", 1, 1), "_", (_BASE62, 36, 36)),
    "chat_token": (
        "xox",
        ("bp", 1, 1),
        "-",
        (string.digits + "-", 22, 27),
        (_BASE62, 24, 32),
    ),
    "payment_key": ("sk_live_", (_BASE62, 24, 48)),
    "web_token_part": ("eyJ", (_BASE64_URL, 24, 96)),
    "lower_hex_key": (("0123456789abcdef", 32, 64),),
    "upper_hex_key": (("0123456789ABCDEF", 32, 64),),
    "base64_key": ((_BASE64, 32, 64),),
    "base64_url_key": ((_BASE64_URL, 32, 64),),
}


def generate_credential_examples(
    examples_per_format: int = 200, seed: int = 42
) -> dict[str, list[str]]:
    """Generate random examples for each format in ``COMMON_FORMATS``."""
    rng = random.Random(seed)

    def generate_segment(segment: str | tuple[str, int, int]) -> str:
        if isinstance(segment, str):
            return segment
        alphabet, min_length, max_length = segment
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return {
        name: [
            "".join(map(generate_segment, segments)) for _ in range(examples_per_format)
        ]
        for name, segments in COMMON_FORMATS.items()
    }
