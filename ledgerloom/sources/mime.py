"""Reading raw RFC 822 messages: subjects, headers and the MIME part tree.

These helpers run inside Spark tasks (one message at a time) and use only the
standard library ``email`` package.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.header
import email.parser
import email.policy
import email.utils
import quopri
import re
from email.message import Message

# An RFC 2047 encoded word: =?charset?encoding?text?=
_ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([qQbB])\?([^?]*)\?=")
# A line break followed by white space (header folding).
_FOLD = re.compile(r"\r?\n(?=[ \t])")


def unfold(value: str) -> str:
    """Remove each line break that is followed by white space, keeping the white space."""
    return _FOLD.sub("", value)


def _decode_word(charset: str, enc: str, text: str) -> str:
    charset = charset.split("*", 1)[0] or "utf-8"
    if enc in "bB":
        padded = text + "=" * (-len(text) % 4)
        try:
            raw = base64.b64decode(padded)
        except (binascii.Error, ValueError):
            return f"=?{charset}?{enc}?{text}?="
    else:
        raw = quopri.decodestring(text.replace("_", " ").encode("ascii", "replace"), header=True)
    try:
        return raw.decode(charset, errors="replace")
    except LookupError:
        return raw.decode("utf-8", errors="replace")


def decode_rfc2047(value: str | None) -> str | None:
    """Unfold a header value and decode every encoded word.

    White space between two adjacent encoded words is dropped; all other text
    is kept exactly, case included.
    """
    if value is None:
        return None
    value = unfold(value)
    out: list[str] = []
    pos = 0
    last_was_word = False
    for m in _ENCODED_WORD.finditer(value):
        between = value[pos:m.start()]
        if not (last_was_word and between.strip(" \t") == ""):
            out.append(between)
        out.append(_decode_word(*m.groups()))
        pos = m.end()
        last_was_word = True
    out.append(value[pos:])
    return "".join(out)


def parse_message(content: bytes) -> Message:
    # compat32 keeps header values exactly as stored, folding included.
    return email.message_from_bytes(content, policy=email.policy.compat32)


def _header_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, email.header.Header):
        return str(value)
    return str(value)


def message_header_fields(content: bytes) -> tuple[str | None, str | None, str | None]:
    """(raw subject as stored, decoded subject, unfolded Date header) of one message."""
    parser = email.parser.BytesHeaderParser(policy=email.policy.compat32)
    msg = parser.parsebytes(content)
    raw = _header_text(msg.get("Subject"))
    date = _header_text(msg.get("Date"))
    return raw, decode_rfc2047(raw), (unfold(date) if date is not None else None)


def part_filename(part: Message) -> str | None:
    """Content-Disposition filename, else Content-Type name, with encoded words decoded."""
    name = part.get_filename()
    if name is None:
        name = part.get_param("name", header="content-type")
        if isinstance(name, tuple):
            name = email.utils.collapse_rfc2231_value(name)
    if name is None:
        return None
    return decode_rfc2047(str(name))


def message_parts(content: bytes) -> list[dict]:
    """Every MIME part in depth-first pre-order, the message itself being part 0."""
    msg = parse_message(content)
    parts = []
    for i, part in enumerate(msg.walk()):
        container = part.is_multipart()
        payload = None if container else part.get_payload(decode=True)
        if not container and payload is None:
            payload = b""
        disposition = part.get("Content-Disposition")
        parts.append({
            "part_no": i,
            "content_type": part.get_content_type().lower(),
            "disposition": None if disposition is None else str(disposition),
            "filename": part_filename(part),
            "n_bytes": None if container else len(payload),
            "payload": payload,
        })
    return parts
