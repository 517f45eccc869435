"""Image links and image-store paths as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import strip_ws

# Extensions a photo lookup by product id tries, in this order.
ID_IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".bmp", ".tiff", ".webp"]
# Extensions counted as images in folder statistics and URL validation.
FOLDER_IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".gif", ".bmp", ".webp"]
# Extensions counted as downloaded images in a run summary.
SUMMARY_IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".gif", ".bmp"]
# Words that mark a URL as an image URL when no image extension ends it.
IMAGE_URL_WORDS = ["image", "img", "photo", "pic"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_http_link(link) -> Column:
    """Non-null and starting with http:// or https:// exactly (no trimming)."""
    c = _col(link)
    return c.isNotNull() & (c.startswith("http://") | c.startswith("https://"))


def last_segment(link) -> Column:
    """Last non-empty '/' segment of the whole link, query string included."""
    return F.regexp_extract(_col(link), r"(?s)([^/]+)/*\z", 1)


def url_to_filename(link) -> Column:
    """File name a fetcher stores a link under: its last segment, or
    ``image_<md5 of the link>.jpg`` when that segment has no '.'."""
    seg = last_segment(link)
    fallback = F.concat(F.lit("image_"), F.md5(_col(link)), F.lit(".jpg"))
    return F.when(seg.contains("."), seg).otherwise(fallback)


def url_host(link) -> Column:
    """Host of a link: trimmed, lower-cased, the text after the first '://'
    up to '/', '?' or the end; NULL without '://'."""
    low = F.lower(strip_ws(_col(link)))
    return F.when(low.contains("://"), F.regexp_extract(low, r"(?s)^.*?://([^/?]*)", 1))


def looks_like_image_url(trimmed_link) -> Column:
    """http(s) link whose lower-case form ends in an image extension or
    contains an image word."""
    c = _col(trimmed_link)
    low = F.lower(c)
    ends = None
    for ext in FOLDER_IMAGE_EXTENSIONS:
        cond = low.endswith(ext)
        ends = cond if ends is None else ends | cond
    words = None
    for w in IMAGE_URL_WORDS:
        cond = low.contains(w)
        words = cond if words is None else words | cond
    return is_http_link(c) & (ends | words)


def path_name(path) -> Column:
    """Base name of a store path."""
    return F.substring_index(_col(path), "/", -1)


def path_folder(path) -> Column:
    """Folder part of a store path (everything before the last '/')."""
    c = _col(path)
    return F.regexp_extract(c, r"(?s)^(.*)/[^/]*\z", 1)


def name_stem(name) -> Column:
    """Name without its last extension; unchanged when it has no '.'."""
    c = _col(name)
    return F.when(c.contains("."), F.regexp_extract(c, r"(?s)^(.*)\.[^.]*\z", 1)).otherwise(c)


def name_extension(name) -> Column:
    """Last extension with its dot, case kept; '' without a '.'."""
    return F.regexp_extract(_col(name), r"(?s)(\.[^.]*)\z", 1)


def split_extension(name) -> Column:
    """Extension as os.path.splitext sees it, lower-cased: leading dots do
    not start an extension, so '.jpg' has none and '._a.jpg' has '.jpg'."""
    return F.lower(F.regexp_extract(_col(name), r"(?s)^\.*[^.].*(\.[^.]*)\z", 1))


def has_suffix_ci(name, extensions) -> Column:
    """Name ends, case-insensitively, in one of the extensions."""
    low = F.lower(_col(name))
    cond = None
    for ext in extensions:
        c = low.endswith(ext)
        cond = c if cond is None else cond | c
    return cond


def decoded_path(path) -> Column:
    """A path whose special characters are written as ``%..``, in plain text."""
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))
