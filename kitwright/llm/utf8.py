"""Incremental UTF-8 decoding for tokens that end in the middle of a character."""

# Well-formed sequences per the Unicode standard: (lead bytes, continuation byte count, valid second bytes).
_MULTIBYTE_SEQUENCES = [
    (range(0xC2, 0xE0), 1, range(0x80, 0xC0)),
    (range(0xE0, 0xE1), 2, range(0xA0, 0xC0)),
    (range(0xE1, 0xED), 2, range(0x80, 0xC0)),
    (range(0xED, 0xEE), 2, range(0x80, 0xA0)),
    (range(0xEE, 0xF0), 2, range(0x80, 0xC0)),
    (range(0xF0, 0xF1), 3, range(0x90, 0xC0)),
    (range(0xF1, 0xF4), 3, range(0x80, 0xC0)),
    (range(0xF4, 0xF5), 3, range(0x80, 0x90)),
]
_CONTINUATION_BYTES = range(0x80, 0xC0)

# A decoder state is (number of bytes remaining in the character, allowed next bytes).
_BOUNDARY_STATE = (0, range(0))
_STATE_BY_LEAD_BYTE = {
    byte: (remaining, allowed)
    for lead_bytes, remaining, allowed in _MULTIBYTE_SEQUENCES
    for byte in lead_bytes
}


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives. Invalid bytes decode to U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next bytes and return any complete characters."""
        data = self._held + data
        # A lead byte always resets the state, so the last three bytes determine the final state.
        complete_length = len(data) - _incomplete_suffix_length(data[-3:])
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """End the stream, returning U+FFFD if the last character was truncated and an empty string otherwise."""
        buffered, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if buffered else ""


def _incomplete_suffix_length(data: bytes) -> int:
    (remaining, allowed), consumed = _BOUNDARY_STATE, 0
    for byte in data:
        if remaining and byte in allowed:
            remaining = remaining - 1
            allowed = _CONTINUATION_BYTES
            consumed = consumed + 1
        else:
            (remaining, allowed), consumed = (
                _STATE_BY_LEAD_BYTE.get(byte, _BOUNDARY_STATE),
                1,
            )
    return consumed if remaining else 0
