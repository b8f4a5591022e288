"""Extraction of feed and archive URLs from an XML document."""

from __future__ import annotations

from xml.etree import ElementTree

# Substring of the registry attribute name that holds a feed URL.
FEED_ATTRIBUTE = "spatial_dataset_identifier_code"


def addresses_in(body: str | None) -> dict | None:
    """Return the URLs of the ``feeds`` and ``archives`` referenced in a document, or None if the XML is malformed."""
    try:
        root = ElementTree.fromstring(body or "")
    except (ElementTree.ParseError, ValueError):
        return None
    attributes = (
        attribute for query in root.iterfind("Query") for attribute in query.items()
    )
    return {
        "feeds": [value for name, value in attributes if FEED_ATTRIBUTE in name],
        "archives": [
            link.get("href").strip()
            for link in root.iterfind("{*}entry/{*}link[@href]")
        ],
    }
