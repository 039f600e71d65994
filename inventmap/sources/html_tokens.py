"""Single-pass HTML tokenizer that follows the tokenization rules of the HTML standard."""

import html
import re
from collections.abc import Iterator

# Elements whose content is not parsed as markup. Browsers render textarea and xmp as text and hide the rest.
_HIDDEN_TEXT_TAGS = ("script", "style", "title", "iframe", "noembed", "noframes")
_RAW_TEXT_TAGS = (*_HIDDEN_TEXT_TAGS, "textarea", "xmp")

# Attributes end at the first '>' outside a quoted value. The common case with no quotes is tried first.
_ATTRIBUTES = r"""[^>"']*+(?=>)|(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_TOKEN = re.compile(
    rf"""(?:
        <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])(?:{_ATTRIBUTES})>(.*?)(?=</\1[\s/>]|\Z)  # an element with raw text
      | <(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>                                         # any other tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                                 # a comment
      | </?[a-z].*                                                                  # a tag that the page cuts off
      | <[!?/][^>]*+>?                                                              # a declaration or bogus comment
    )([^<]*+(?:<(?![a-z!?/])[^<]*+)*+)                                              # and the text after it""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""")


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's lowercase name, its attributes, and the visible text up to the next tag or comment.

    End tag names start with a slash. Comments and declarations have an empty name.
    """
    for raw_element, raw_text, name, attributes, text in _TOKEN.findall(page):
        if raw_element:
            name = raw_element.lower()
            text = (
                ""
                if name in _HIDDEN_TEXT_TAGS
                else html.escape(raw_text) if name == "xmp" else raw_text
            )
        yield name.lower(), attributes, html.unescape(text)


def attribute(attributes: str, name: str) -> str:
    """Return the first value of the named attribute, or an empty string if there is none."""
    for key, value in _ATTRIBUTE.findall(attributes):
        if key.lower() == name:
            return html.unescape(value.strip("\"'"))
    return ""
