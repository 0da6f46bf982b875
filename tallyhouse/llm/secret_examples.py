"""Training data for the secret tagger: corpus passages with random credentials and hard negatives inserted.

Labelled real secrets can't be shared, so every credential here is synthetic, in the formats that real services use.
"""

import random
import re
import string
from collections.abc import Sequence

LINES_PER_TEXT = 12
WORDS_PER_LINE = 12

_ALPHANUMERIC = string.ascii_letters + string.digits
# In a template, <n:8-12> expands to between 8 and 12 random characters from alphabet n.
_ALPHABETS = {
    "a": _ALPHANUMERIC,
    "b": _ALPHANUMERIC + "+/",
    "u": _ALPHANUMERIC + "-_",
    "p": _ALPHANUMERIC + string.digits + "!#$%&*",
    "A": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "n": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
}
_PLACEHOLDER = re.compile(r"<(\w):(\d+)(?:-(\d+))?>")

# Keys that are identifiable by their format alone.
_KEY_TEMPLATES = (
    "ghp_<a:36>",
    "glpat-<a:20>",
    "sk-<a:32-48>",
    "sk_live_<a:24>",
    "xoxb-<n:11>-<n:12>-<a:24>",
    "AKIA<A:16>",
    "AIza<u:34><a:1>",
    "eyJ<a:17-33>.eyJ<u:30-60>.<u:42><a:1>",
    "<a:1><b:38><a:1>",
    "<a:1><b:42>=",
    "<a:24-64>",
    "<x:32-64>",
    "<X:32-64>",
)
# Secrets that are identifiable only from context.
_PASSWORD_TEMPLATES = (
    "<a:1><p:6-12><n:1>",
    "<W:1><w:4-8><n:2-4>",
    "<w:5-8><n:1-4>",
    "<a:8-16><n:1>",
)
# (prefix, suffix) pairs that surround a secret.
_SECRET_CONTEXTS = (
    ('password = "', '"'),
    ("password: ", ""),
    ("passwd=", ""),
    ("pwd='", "'"),
    ("the password is ", ""),
    ('"client_secret": "', '",'),
    ('token = "', '"'),
    ("export API_KEY=", ""),
    ("Authorization: Bearer ", ""),
    ("--password ", ""),
    ("<w:5-8>://<w:4-8>:", "@<w:5-9>.example/<w:4>"),
)
_HARD_NEGATIVE_TEMPLATES = (
    "<w:2-14>.<n:2>@<w:4><n:1>.example.com",
    "<w:3-10><n:0-3>@<w:4-9>.org",
    "https://<w:4-9>.example.org/<w:2-8>/<n:3-6>?<w:4>=<n:1-2>",
    "<n:1-3>.<n:1-3>.<n:1-3>.<n:1-3>",
    "+<n:1-2>-<n:3>-<n:3>-<n:4>",
    "(<n:3>) <n:3>-<n:4>",
    "<n:3>-<n:2>-<n:4>",
    "<n:1-19>",
    "<n:4> <n:4> <n:4> <n:4>",
    "<W:2><n:18-22>",
    "<n:4>-<n:2>-<n:2>T<n:2>:<n:2>:<n:2>Z",
    "<x:8>-<x:4>-<x:4>-<x:4>-<x:12>",
    "v<n:1>.<n:1-2>.<n:1-2>",
    "<W:2> <W:2>-<W:2> <n:1>.<n:1>",
    "<W:0-1><w:2-10><n:1-4>",
    "<w:3-6><W:1><w:4-9><W:1><w:4-9>(<w:1-5>)",
    "<W:0-1><w:16-60>",
    "/<w:3-6>/<w:3-9>/<w:3-9>_<w:3-9>.<w:2-3>",
    '<w:4-9> = "<w:3-12>"',
    "<w:4-9>_<w:3-6>: <n:1-5>",
    "the password is <w:3-9>",
    "<w:2-5> token <w:2-9>",
    "password = <w:3>_<w:4>()",
)
_SUFFIXES = ("",) * 8 + (".", ",", ";", ")", "!!", "###", "***", "%%%", "&&&", "$$$")


def _fill_template(template: str, rng: random.Random) -> bytes:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len = placeholder.groups()
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template).encode()


def _generate_insertion(rng: random.Random) -> tuple[bytes, bytes, bytes]:
    """Generate a random (prefix, secret, suffix) to insert. The secret is empty for negative examples."""
    kind = rng.choices(["key", "setting", "look-alike", "nothing"], [2, 4, 8, 3])[0]
    if kind == "key":
        return b"", _fill_template(rng.choice(_KEY_TEMPLATES), rng), b""
    if kind == "setting":
        (prefix, suffix), template = rng.choice(_SECRET_CONTEXTS), rng.choice(
            rng.choice([_KEY_TEMPLATES, _PASSWORD_TEMPLATES])
        )
        return (
            _fill_template(prefix, rng),
            _fill_template(template, rng),
            _fill_template(suffix, rng),
        )
    hard_negative = (
        _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        if kind == "look-alike"
        else b""
    )
    return hard_negative.upper() if rng.random() < 0.2 else hard_negative, b"", b""


def generate_text_with_secrets(
    words: Sequence[bytes], rng: random.Random
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return a synthetic training text and the byte spans of its secrets.

    Each line is a random passage from ``words``, usually with a secret or a hard negative inserted.
    """
    text, spans = b"", []
    for _ in range(LINES_PER_TEXT):
        start = rng.randrange(max(len(words), 1))
        passage = words[start : start + rng.randint(0, WORDS_PER_LINE)]
        insert_at = rng.randint(0, len(passage))
        prefix, secret, suffix = _generate_insertion(rng)
        text += b" ".join([*passage[:insert_at], prefix])
        if secret:
            spans.append((len(text), len(text) + len(secret)))
        text += (
            b" ".join(
                [secret + suffix + rng.choice(_SUFFIXES).encode(), *passage[insert_at:]]
            )
            + b"\n"
        )
    return text, spans
