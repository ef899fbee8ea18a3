"""Settings of a curation run, with the defaults of the price-prediction recipe.

Every job takes a :class:`CurationConfig`; nothing reads module-level state, so a
run can change any limit without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Phrases deleted from the details text, in this order (order matters: an
# earlier deletion can create a later match).
REMOVAL_PHRASES = (
    '"Batteries Included?": "No"',
    '"Batteries Included?": "Yes"',
    '"Batteries Required?": "No"',
    '"Batteries Required?": "Yes"',
    "By Manufacturer",
    "Item",
    "Date First",
    "Package",
    ":",
    "Number of",
    "Best Sellers",
    "Number",
    "Product ",
)

# Prompt template pieces.
PRICE_QUESTION = "How much does this cost to the nearest dollar?"
PRICE_PREFIX = "Price is $"


@dataclass(frozen=True)
class CurationConfig:
    """Limits and parameters of curation, balancing and splitting."""

    min_tokens: int = 150
    max_tokens: int = 160
    min_chars: int = 300
    # Content is cut to this many characters before it is scrubbed.
    ceiling_chars: int = 160 * 7
    min_price: float = 0.5
    max_price: float = 999.49
    seed: int = 42
    train_size: int = 400_000
    test_size: int = 2_000
    slot_threshold: int = 240
    max_per_slot: int = 1_200
    # Slots outside 1..999 are dropped by the balancer.
    slot_min: int = 1
    slot_max: int = 999
    heavy_category: str = "Automotive"
    heavy_weight: float = 1.0
    other_weight: float = 5.0
    question: str = PRICE_QUESTION
    prefix: str = PRICE_PREFIX
    removal_phrases: tuple[str, ...] = field(default=REMOVAL_PHRASES)

    def with_(self, **changes) -> "CurationConfig":
        """A copy with some fields changed."""
        return replace(self, **changes)


DEFAULT_CONFIG = CurationConfig()
