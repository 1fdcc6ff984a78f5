"""Brute-force reference implementations that share no code with the library."""

import hashlib
import itertools
import os
import re
import unicodedata
from functools import cache
from html.parser import HTMLParser

import numpy as np
from sentencepiece import SentencePieceProcessor

WHITESPACE = " \t\n\v\f\r"


@cache
def _load_sentencepiece_model():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=model_file)


def count_pieces(text):
    return len(_load_sentencepiece_model().encode(text))


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text)


def count_words(text):
    return len(words(text))


def _split_into_units(text, count_tokens, chunk_size):
    for sentence in re.findall(f"[^.!?]*[.!?]+[{WHITESPACE}]*|[^.!?]+", text):
        if count_tokens(sentence) <= chunk_size:
            yield sentence
            continue
        for word in re.findall(
            f"[{WHITESPACE}]*[^{WHITESPACE}]+[{WHITESPACE}]*", sentence
        ) or [sentence]:
            yield from [word] if count_tokens(word) <= chunk_size else word


def chunks(text, count_tokens=count_pieces, chunk_size=500, overlap=50):
    """Split text into overlapping chunks and return (content, token count) pairs."""
    units = list(_split_into_units(text or "", count_tokens, chunk_size))
    token_counts = [count_tokens(unit) for unit in units]
    result = []
    start = 0
    while start < len(units):
        stop = start + 1
        while stop < len(units) and sum(token_counts[start : stop + 1]) <= chunk_size:
            stop += 1
        result.append(
            (
                "".join(units[start:stop]).strip(WHITESPACE),
                sum(token_counts[start:stop]),
            )
        )
        if stop == len(units):
            break
        start += 1
        while start < stop and (
            sum(token_counts[start:stop]) > overlap
            or sum(token_counts[start : stop + 1]) > chunk_size
        ):
            start += 1
    return [(content, n_tokens) for content, n_tokens in result if content]


def join_sections(sections):
    return "\n".join(
        section.replace("\n", "").replace(" .", ".") for section in sections
    )


def terms(text):
    runs = itertools.groupby(
        text.lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_term, run in runs if is_term]


def hashed_vector(text):
    vector = np.zeros(256)
    for term in set(terms(text)):
        term_hash = int(hashlib.md5(term.encode()).hexdigest()[:15], 16)
        vector[term_hash % 256] += 1 if term_hash < 2**59 else -1
    return vector / (np.linalg.norm(vector) or 1)


def get_valid_vectors(rows, key_col):
    """Return the finite, non-zero, 128-dimensional embeddings, keyed by ``key_col``."""
    non_null_rows = (
        row for row in rows if row["embedding"] and None not in row["embedding"]
    )
    vectors = {row[key_col]: np.array(row["embedding"]) for row in non_null_rows}
    return {
        k: v
        for k, v in vectors.items()
        if len(v) == 128 and np.isfinite(v).all() and v.any()
    }


def distance(left, right):
    return float(np.square(np.subtract(left, right)).sum().round(6))


def rank_by_distance(query, vectors):
    """Return (squared L2 distance, id) pairs for a dict of vectors, nearest first."""
    if not vectors:
        return []
    distances = np.square(np.array(list(vectors.values())) - query).sum(axis=1).round(6)
    return sorted(zip(distances.tolist(), vectors))


def label(chunk):
    file_name = ("unknown" if chunk["url"] is None else chunk["url"]).split("/")[-1]
    return re.sub(r"[\W_]+", "_", file_name) + f"-{chunk['chunk_no'] or 0}"


def context(hit_chunks):
    return "\n\n".join(f"[{label(chunk)}] {chunk['content']}" for chunk in hit_chunks)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        new_root, old_root = sorted((roots[a], roots[b]))
        if new_root != old_root:
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def roc_auc(scores, is_relevant):
    scores = np.array(scores)
    is_relevant = np.array(is_relevant)
    return (np.sign(scores[is_relevant, None] - scores[~is_relevant]).mean() + 1) / 2


class _SectionCollector(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title")

    def __init__(self):
        super().__init__()
        self.sections, self.hidden = [""], False

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.hidden = tag in self.CDATA_CONTENT_ELEMENTS

    def handle_startendtag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.hidden = False
        if tag == "br":
            self.sections[-1] += "\n"
        elif tag not in ("a", "b", "i", "u", "em", "strong", "span"):
            self.sections.append("")

    def handle_data(self, data):
        if not self.hidden:
            self.sections[-1] += data


def extract_html_sections(html):
    collector = _SectionCollector()
    collector.feed(html or "")
    collector.close()
    return [
        text for section in collector.sections if (text := section.strip(WHITESPACE))
    ]
