"""Site profile and fixed vocabularies used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteProfile:
    """Everything the crawl-replay jobs need to know about one classifieds site.

    Class names are matched as case-sensitive substrings of single class tokens.
    The card selectors are tried in order; the first one with any match on a
    page wins.
    """

    base_url: str = "https://listings.example"
    index_path: str = "/real-estate-for-sale/"
    source_name: str = "adboard"
    card_classes: tuple[str, ...] = ("CardGrid_container", "Features_item", "advert-grid__item")
    title_class: str = "CardGrid_title"
    price_class: str = "CardGrid_price"
    detail_block_class: str = "Detail_block"
    feature_item_class: str = "Features_item"
    feature_item_exclude: str = "show-more"
    listing_link_marker: str = "/adv/"
    location_prefix: str = "Location:"
    default_city: str | None = "Nicosia"
    max_pages_default: int = 999
    #: Take a link that starts with http:// or https:// as the address, without the base url before it.
    keep_absolute_links: bool = False
    #: Whole-number features whose thousands marks are honoured ('1.246 m²' is 1246, not 1).
    grouped_digit_keys: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)


DEFAULT_PROFILE = SiteProfile()

# Detail-page feature columns of the listing record, in record order, with
# their Spark types. The label table says which page label fills which key.
DETAIL_KEYS: tuple[tuple[str, str], ...] = (
    ("reference_number", "string"),
    ("property_area_sqm", "int"),
    ("property_type", "string"),
    ("parking", "string"),
    ("condition", "string"),
    ("plot_area_sqm", "int"),
    ("furnishing", "string"),
    ("included", "string"),
    ("postal_code", "string"),
    ("construction_year", "int"),
    ("online_viewing", "string"),
    ("air_conditioning", "string"),
    ("energy_efficiency", "string"),
    ("bedrooms", "int"),
    ("bathrooms", "int"),
    ("price_per_sqm", "string"),
)

# The 25 columns of a listing record, in export order.
RECORD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("source", "string"),
    ("reference_number", "string"),
    ("external_id", "string"),
    ("url", "string"),
    ("title", "string"),
    ("price", "double"),
    ("city", "string"),
    ("district", "string"),
    ("area", "string"),
    ("bedrooms", "int"),
    ("bathrooms", "int"),
    ("property_area_sqm", "int"),
    ("plot_area_sqm", "int"),
    ("property_type", "string"),
    ("parking", "string"),
    ("condition", "string"),
    ("furnishing", "string"),
    ("included", "string"),
    ("postal_code", "string"),
    ("construction_year", "int"),
    ("online_viewing", "string"),
    ("air_conditioning", "string"),
    ("energy_efficiency", "string"),
    ("price_per_sqm", "string"),
    ("scraped_date", "timestamp_ntz"),
)

RECORD_DDL = ", ".join(f"{n} {t}" for n, t in RECORD_COLUMNS)

# Canonical English city names keyed by lower-case spellings seen in the
# site's records (the site's own request key spells Larnaca as "larnaka").
CITY_SPELLINGS: dict[str, str] = {
    "nicosia": "Nicosia",
    "limassol": "Limassol",
    "larnaca": "Larnaca",
    "larnaka": "Larnaca",
    "paphos": "Paphos",
    "famagusta": "Famagusta",
}

# The second site writes towns in Greek transliteration or English.
PORTAL_TOWN_SPELLINGS: dict[str, str] = {
    "lefkosia": "Nicosia",
    "nicosia": "Nicosia",
    "lemesos": "Limassol",
    "limassol": "Limassol",
    "larnaca": "Larnaca",
    "larnaka": "Larnaca",
    "pafos": "Paphos",
    "paphos": "Paphos",
    "ammochostos": "Famagusta",
    "famagusta": "Famagusta",
}

# Greek capital letters (and small omicron) that look like Latin letters,
# with the Latin letter each one is folded to in categorical fields.
GREEK_LOOKALIKES = "ΑΒΕΗΙΚΜΝΟΡΤΥΧο"
LATIN_EQUIVALENTS = "ABEHIKMNOPTYXo"

# Categorical record fields in which Greek look-alike letters are folded.
FOLDED_FIELDS = (
    "property_type",
    "parking",
    "condition",
    "furnishing",
    "included",
    "online_viewing",
    "energy_efficiency",
)
