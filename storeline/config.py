"""Fixed vocabularies and lookup data shared by every job."""

from __future__ import annotations

# The brands that deliver feeds.  A file belongs to a brand only when its name
# starts with the lower-case code, a dash, and ends with ".json".
BRANDS: tuple[str, ...] = ("clp", "okay", "spar", "dats", "cogo")
BRAND_FILE_PATTERN = r"^(clp|okay|spar|dats|cogo)-.*\.json$"

# Field roles: a field of the parent object plays a role when its name contains
# one of these fragments, compared case-insensitively.
ROLE_PARENT: dict[str, str] = {
    "postal": "address",
    "house": "address",
    "street": "address",
    "latitude": "geoCoordinates",
    "longitude": "geoCoordinates",
}
ROLE_PATTERNS: dict[str, tuple[str, ...]] = {
    "postal": ("postal", "zip", "postcode"),
    "house": ("house", "number"),
    "street": ("street", "road", "avenue", "lane"),
    "latitude": ("lat",),
    "longitude": ("lon", "lng"),
}
MASKED_ROLES: tuple[str, ...] = ("house", "street")

# Belgian postal code ranges, inclusive, and the province each one maps to.
PROVINCE_RANGES: tuple[tuple[int, int, str], ...] = (
    (1000, 1299, "Brussel"),
    (1300, 1499, "Waals-Brabant"),
    (1500, 1999, "Vlaams-Brabant"),
    (2000, 2999, "Antwerpen"),
    (3000, 3499, "Vlaams-Brabant"),
    (3500, 3999, "Limburg"),
    (4000, 4999, "Luik"),
    (5000, 5999, "Namen"),
    (6000, 6599, "Henegouwen"),
    (6600, 6999, "Luxemburg"),
    (7000, 7999, "Henegouwen"),
    (8000, 8999, "West-Vlaanderen"),
    (9000, 9999, "Oost-Vlaanderen"),
)
PROVINCES: tuple[str, ...] = tuple(sorted({label for _, _, label in PROVINCE_RANGES}))
UNKNOWN_PROVINCE = "Unknown"

# Top-level fields that never reach the location table.
UNWANTED_FIELDS: tuple[str, ...] = ("placeSearchOpeningHours",)

# Token that replaces a non-empty house or street value.
MASK_TOKEN = "***"

# Bounding box of the country: (lat_min, lat_max, lon_min, lon_max), inclusive.
COUNTRY_BOX: tuple[float, float, float, float] = (49.45, 51.55, 2.50, 6.45)

# Mean earth radius in metres, for great-circle distances.
EARTH_RADIUS_M = 6371008.8
