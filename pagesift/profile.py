"""Site profile: every site-specific value the extraction rules need.

The engine itself is site-neutral.  A ``Profile`` is a frozen value whose
settings enter the Spark plan as literals, so Catalyst can fold them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Info-label aliases: a cleaned, lower-cased label (trailing ':' removed) and the
# record field it fills.
DEFAULT_ALIASES: tuple[tuple[str, str], ...] = (
    ("movie name", "movie_name"),
    ("web-series name", "movie_name"),
    ("series name", "movie_name"),
    ("show name", "movie_name"),
    ("release year", "release_year"),
    ("format", "format"),
    ("size", "size"),
    ("original language", "original_lang"),
    ("quality", "quality"),
    ("genres", "genres"),
    ("genre", "genres"),
    ("cast", "cast"),
    ("season", "season"),
    ("episodes", "episodes"),
    ("imdb rating", "imdb_rating"),
)

# The eleven info fields, in record column order.
INFO_FIELDS: tuple[str, ...] = (
    "movie_name", "release_year", "format", "size", "original_lang", "quality",
    "genres", "cast", "imdb_rating", "season", "episodes",
)

# Words that mark a heading as naming a quality group (whole word, any case).
DEFAULT_HEADING_WORDS: tuple[str, ...] = (
    "4k", "2160p", "1080p", "720p", "480p", "360p", "240p", "hdtc", "hdrip",
    "webrip", "web-dl", "bdrip", "dvdrip", "hevc", "x264", "x265",
)

# Image URLs containing one of these (any case) are site decoration.
DEFAULT_IMAGE_SKIP_WORDS: tuple[str, ...] = ("logo", "favicon", "emoji", "avatar", "banner", "templates")
# Screenshot URLs must contain one of these (case-sensitive).
DEFAULT_IMAGE_PATH_WORDS: tuple[str, ...] = ("/uploads/", "/posts/")


@dataclass(frozen=True)
class Profile:
    """Extraction settings of one site.

    base_url        prefix for root-relative image URLs
    own_hosts       substrings marking the site's own links (never downloads)
    allowed_hosts   substrings marking file-host links (always downloads)
    brand_labels    anchor texts that are the site's name, not a category
    title_suffix    text removed from an og:title fallback
    """

    base_url: str
    own_hosts: tuple[str, ...]
    allowed_hosts: tuple[str, ...]
    brand_labels: tuple[str, ...] = ()
    title_suffix: str = ""
    aliases: tuple[tuple[str, str], ...] = DEFAULT_ALIASES
    heading_words: tuple[str, ...] = DEFAULT_HEADING_WORDS
    image_skip_words: tuple[str, ...] = DEFAULT_IMAGE_SKIP_WORDS
    image_path_words: tuple[str, ...] = DEFAULT_IMAGE_PATH_WORDS
    link_container_class: str = "download-links-div"
    section_keyword: str = "SYNOPSIS"
    type_fields: tuple[str, ...] = ("season", "episodes")
    type_url_word: str = "season"
    type_labels: tuple[str, str] = ("series", "movie")
    embed_ids: tuple[str, ...] = ("IndStreamPlayer",)
    embed_classes: tuple[str, ...] = ("stream-player", "online-player")
    embed_src_words: tuple[str, ...] = ("player", "embed", "stream")
    category_scopes: tuple[tuple[str, str | None], ...] = field(
        default=(("article", None), ("*", "post-content"), ("div", "full-text")))

    @property
    def heading_pattern(self) -> str:
        words = "|".join(w.replace("-", r"\-") for w in self.heading_words)
        return rf"(?iU)\b({words})\b"


# The catalog site whose pages the bundled jobs process.
CATALOG = Profile(
    base_url="https://catalog.example.com",
    own_hosts=("catalog.example.com", "catalogmirror.example.com"),
    allowed_hosts=("files.example.net", "dl.example.org", "vault.example.io", "share.example.biz"),
    brand_labels=("Catalog",),
    title_suffix=" - Catalog",
)
