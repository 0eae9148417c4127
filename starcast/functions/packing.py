"""Compact, lossless encoding of a node id and its star rating as a single array entry.

Rating arrays make up most of the neighbour operators' shuffle data, and they compress poorly. Whole-
and half-star ratings are packed into one integer with the node id; other ratings fall back to a struct.
"""

from dataclasses import dataclass

_HALF_STARS = range(2, 11)
_RADIX = len(_HALF_STARS)


@dataclass(frozen=True)
class PackedEntryCodec:
    """Builds SQL to encode and decode entries of the type (``kind``) selected by :meth:`narrowest`."""

    kind: str

    @staticmethod
    def narrowest(node_col: str) -> str:
        """Return a SQL aggregate that selects the narrowest entry type for all ``node_col`` and ``stars`` values."""
        return f"""CASE WHEN NOT bool_and({node_col} >= 0 AND stars * 2 IN {tuple(_HALF_STARS)}) THEN 'struct'
                        WHEN max({node_col}) < {2**31 // _RADIX} THEN 'int'
                        WHEN max({node_col}) < {2**63 // _RADIX} THEN 'bigint' ELSE 'struct' END"""

    def entry(self, node_col: str) -> str:
        """Return SQL that encodes ``node_col`` and ``stars`` as one entry. Entries sort by node id."""
        if self.kind == "struct":
            return f"named_struct('node', {node_col}, 'stars', stars)"
        return f"{self.kind}(bigint({node_col}) * {_RADIX} + int(stars * 2 - {_HALF_STARS.start}))"

    def node(self, entry: str) -> str:
        return f"{entry}.node" if self.kind == "struct" else f"{entry} DIV {_RADIX}"

    def stars(self, entry: str) -> str:
        return (
            f"{entry}.stars"
            if self.kind == "struct"
            else f"({entry} % {_RADIX} + {_HALF_STARS.start}) / 2D"
        )
