"""What counts as masked, as a browser bucket, and as a known channel type.

``STANDARD`` holds the definitions that the reports use. A job that takes
``definitions`` can count under others, e.g. to see what a proposed change does.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

# Prefix of an anonymised (masked) cookie id. The test is a plain prefix test on
# the raw value: no trimming and no case folding.
MASK_PREFIX = "0-"

# Named browser buckets in report order, each with the lower-case substrings of
# browser_version that put an event into it. An event can fall into several.
BROWSER_TOKENS: Mapping[str, tuple[str, ...]] = MappingProxyType(
    {
        "safari": ("safari", "ios"),
        "chrome": ("chrome", "google"),
        "firefox": ("mozilla", "firefox"),
        "microsoft_ie": ("edge", "msie"),
        "opera": ("opera",),
        "yandex": ("yandex",),
        "android": ("android",),
    }
)

# Known channel types (matched exactly, case-sensitive) and the event column
# each one reports on, in this order.
DIMENSION_COLUMNS: Mapping[str, str] = MappingProxyType(
    {
        "Display": "site_id",
        "Paid Search": "creative_size_id",
        "Hosted Tag": "page_id",
        "Conversions": "activity_type",
    }
)


@dataclass(frozen=True)
class Definitions:
    """A set of definitions; what is left out is as in ``STANDARD``.

    Reports have a fixed column per browser bucket, so ``browser_tokens``
    must name the same buckets; only their tokens can differ.
    """

    mask_prefixes: tuple[str, ...] = (MASK_PREFIX,)
    browser_tokens: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: BROWSER_TOKENS)
    dimension_columns: Mapping[str, str] = field(default_factory=lambda: DIMENSION_COLUMNS)

    def __post_init__(self) -> None:
        if set(self.browser_tokens) != set(BROWSER_TOKENS):
            raise ValueError(f"browser_tokens must name the buckets {', '.join(BROWSER_TOKENS)}")
        if not self.mask_prefixes or not all(self.mask_prefixes) or not all(self.browser_tokens.values()):
            raise ValueError("every definition needs a prefix or token, and none can be empty")
        if any(t != t.lower() for tokens in self.browser_tokens.values() for t in tokens):
            raise ValueError("browser tokens are compared with lower-cased text, so they must be lower case")

    def dimension(self, channel_type: str | None) -> str | None:
        """The event column that a channel type reports on, None if it is unknown."""
        return self.dimension_columns.get(channel_type or "")


STANDARD = Definitions()
