"""Find licence notices in whole texts by matching templates with markup.

A template is the wording of a notice. ``<<opt>> ... <<end>>`` marks wording that may be
missing, ``<<var:n>>`` a place where up to n words may stand. It is compiled into an
automaton over words that accepts exactly the wordings it allows; a text is scanned from
each place where a template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, text_job, whole_text

#: Words of lower-cased UTF-8: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"<<(opt|end|var:\d+)>>|([^\s<>]+)")

#: Phrases whose every place is reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words that a copyright notice's years and holders may take.
HOLDER = "<<var:20>>"
#: Notices, and the licences' whole wording: label -> template.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license <<opt>> version <<end>> 2.0 <<opt>> the license <<end>>",
    "mit": "<<opt>> released <<end>> <<opt>> licensed <<end>> under the mit license",
    "mit-grant": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:
        The above copyright notice and this permission notice <<opt>> (including the next paragraph) <<end>> shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var:20>> BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
        are met:
        <<var:1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        <<var:1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.
        <<opt>> <<var:1>> Neither the name of <<var:20>> nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission. <<end>>
        THIS SOFTWARE IS PROVIDED BY <<var:20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
        THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var:20>>
        BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
        LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
        OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE""",
    "gpl-notice": "licensed under the gnu <<opt>> lesser <<end>> general public license <<opt>> version <<var:1>> <<end>>",
    "cc-notice": "licensed under <<opt>> a <<end>> cc by <<opt>> nc <<end>> <<opt>> nd <<end>> <<opt>> sa <<end>> <<var:1>> 0",
    "copyright-notice": f"copyright <<opt>> c <<end>> {HOLDER} all rights reserved",
}


@dataclass(frozen=True)
class Automaton:
    """``steps[state]``: the word that leads to the next state (None: any word).

    ``skips[state]``: states that are reached without a word.
    """

    steps: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]

    def closure(self, states: set[int]) -> set[int]:
        """The states and all that can be reached from them without a word."""
        reached, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in reached:
                    reached.add(state)
                    todo.append(state)
        return reached

    def first_words(self) -> set[bytes | None]:
        return {self.steps[s] for s in self.closure({0}) if s < len(self.steps)}

    def match(self, words: list[bytes], at: int) -> int:
        """The end of the longest accepted wording that begins at word ``at``; ``at`` if there is none."""
        accept, end, states = len(self.steps), at, self.closure({0})
        while states:
            if accept in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            at += 1
            states = self.closure({s + 1 for s in states if s < accept and self.steps[s] in (None, word)})
        return end


def compile_template(template: str) -> Automaton:
    """The automaton of a template; raises ValueError for unbalanced markup or wording without a fixed word."""
    steps: list[bytes | None] = []
    skips: dict[int, set[int]] = {}
    optional: list[int] = []
    for markup, text in MARKUP.findall(template):
        if markup == "opt":
            optional.append(len(steps))
        elif markup == "end":
            if not optional:
                raise ValueError(f"<<end>> without <<opt>>: {template}")
            skips.setdefault(optional.pop(), set()).add(len(steps))
        elif markup:
            first, n = len(steps), int(markup[4:])
            steps += [None] * n
            for state in range(first, first + n):
                skips.setdefault(state, set()).add(first + n)
        else:
            steps += WORD.findall(text.encode().lower())
    if optional:
        raise ValueError(f"<<opt>> without <<end>>: {template}")
    automaton = Automaton(tuple(steps), tuple(tuple(skips.get(s, ())) for s in range(len(steps) + 1)))
    if None in automaton.first_words() or len(steps) in automaton.closure({0}):
        raise ValueError(f"A template must begin with a fixed word: {template}")
    return automaton


class LicenceScanner:
    """Finds phrases and templates in texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        wordings = [(phrase, label, True) for phrase, label in phrases.items()]
        wordings += [(template, label, False) for label, template in templates.items()]
        self.starts: dict[bytes, list[tuple[Automaton, str, bool]]] = {}
        for wording, label, is_phrase in wordings:
            automaton = compile_template(wording)
            for word in automaton.first_words():
                self.starts.setdefault(word, []).append((automaton, label, is_phrase))

    def scan(self, text: bytes) -> tuple[int, list[int], set[str], set[str], float]:
        """Number of words, starts of the phrases, their labels, the templates' labels, and
        the share of the text's words that belong to a notice."""
        words = WORD.findall(text.lower())
        starts, base, more, covered = [], set(), set(), set()
        if not self.starts.keys().isdisjoint(words):
            for at, word in enumerate(words):
                for automaton, label, is_phrase in self.starts.get(word, ()):
                    end = automaton.match(words, at)
                    if end > at:
                        covered.update(range(at, end))
                        (base if is_phrase else more).add(label)
                        if is_phrase:
                            starts.append(at)
        return len(words), starts, base, more, len(covered) / max(len(words), 1)


def licence_notices(documents: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """The licence notices of every whole text.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (smallest and
    largest start of a phrase, in words from 0; null without one), base_labels (of the
    phrases), labels (of the templates too; both sorted and joined by commas) and score:
    the share of words that belong to a notice. A null text is empty; an empty text has no
    labels and score 0. Repeated rows stay repeated, other columns are ignored.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, templates)
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column("text")]
            columns = {
                "n_words": pa.array([n for n, *_ in found], pa.int64()),
                "n_base": pa.array([len(starts) for _, starts, *_ in found], pa.int64()),
                "first_word": pa.array([min(starts, default=None) for _, starts, *_ in found], pa.int64()),
                "last_word": pa.array([max(starts, default=None) for _, starts, *_ in found], pa.int64()),
                "base_labels": pa.array([",".join(sorted(base)) for _, _, base, _, _ in found]),
                "labels": pa.array([",".join(sorted(base | more)) for _, _, base, more, _ in found]),
                "score": pa.array([score for *_, score in found], pa.float64()),
            }
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.values()], names=["doc_id", *columns])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(
        scan,
        f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )


@text_job
def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
