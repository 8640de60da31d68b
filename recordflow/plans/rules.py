"""Business rules for the film tables. Changes here apply to every job."""

from __future__ import annotations

from datetime import date

# A page describes a film if it has a director and an IMDb link and is not a series.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"
IMDB_ID_PATTERN = r"tt\d{7}"

# Page keys that hold a film's alternate titles.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Synonyms per canonical key, highest precedence first. Trailing spaces match the source pages.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Cleaned record columns mapped to their source keys, grouped into plain text, parsed
# and list fields.
TEXT_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "country": "Country",
    "companies": "Production company(s)",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
RECORD_FIELDS = TEXT_FIELDS | PARSED_FIELDS | LIST_FIELDS

# Catalog schema: boolean flags, column types, required columns and list columns.
CATALOG_FLAGS = ("adult", "video")
FLAG_VALUES = ("True", "False")
CATALOG_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}
CATALOG_REQUIRED = ("budget",)
CATALOG_LISTS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# The (record, catalog) suffixes for column names that appear in both sources.
SUFFIXES = ("_wiki", "_kaggle")

# The (record, catalog) columns per measure. The catalog value takes precedence unless it is 0.
MEASURES = {
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}

# A page dated after the first cutoff that links to a film released before the second is mislinked.
RECENT_RECORD_CUTOFF = date(1996, 1, 1)
OLD_CATALOG_FILM_CUTOFF = date(1965, 1, 1)

# Columns of the published movies table, in output order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
CREDIT_COLUMNS = (
    "director",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)

# The rating scale and the latest plausible rating timestamp (end of 2099, in Unix seconds).
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
MAX_PLAUSIBLE_EPOCH_SECONDS = 4_102_444_799
