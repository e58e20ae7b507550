"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run of characters that occurs in
a sample of the language; a text needs fewest phrases in its own language.  A
suffix automaton of each sample follows all of the sample's substrings, so a
phrase ends where the automaton has no next state.  Longer samples give longer
phrases, so counts are normalised: each phrase costs the logarithm of the places
it may come from, plus that of the letters that may follow.  The automata are
tables: parsing is a lookup per character, done for many stretches at once.

Only letters matter: case is ignored, and each run of other characters is one
separator.  A phrase does not reach over the end of a stretch of 256
characters, which adds the same number of phrases for every language.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import held_table, release, slices, small_batches, text_bytes

#: The model learns from at most this many documents and characters of each language.
SAMPLE_DOCS = 48
SAMPLE_CHARS = 24_000

_STRETCH = 256
_END, _GAP, _UNKNOWN, _FIRST = 0, 1, 2, 3
_PHRASE = 1 << 30
#: Gaps that a state's moves are tried in before they go to the end of the table.
_TRIES = 64


def language_samples(labelled: DataFrame, doc_id: str = "doc_id", lang: str = "lang", text: str = "text") -> dict[str, str]:
    """A sample text of each language in ``labelled``, from rows spread over all of them.

    The rows of a language fall into SAMPLE_DOCS bins by a hash of their id, and each
    bin gives the row with its smallest hash.  Rows without language or text are left out.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    pick = F.xxhash64(doc_id)
    best = rows.groupBy(lang, F.pmod(pick, F.lit(SAMPLE_DOCS))).agg(F.min(pick).alias("pick")).select("pick").distinct().collect()
    share = SAMPLE_CHARS // SAMPLE_DOCS * 2
    texts = (rows.where(pick.isin([r["pick"] for r in best]))
             .select(F.col(lang).alias("lang"), pick.alias("pick"), F.substring(text, 1, share).alias("text"))
             .dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").collect())
    samples: dict[str, str] = {}
    for row in texts:
        samples[row["lang"]] = f"{samples.get(row['lang'], '')} {row['text']}"[:SAMPLE_CHARS]
    return samples


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Next state by code for each state; the text has no other substrings."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        state, at = len(moves), last
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = links[at]
        if at >= 0:
            other = moves[at][code]
            if lengths[other] == lengths[at] + 1:
                links[state] = other
            else:
                copy = len(moves)
                moves.append(dict(moves[other]))
                links.append(links[other])
                lengths.append(lengths[at] + 1)
                links[other] = links[state] = copy
                while at >= 0 and moves[at].get(code) == other:
                    moves[at][code] = copy
                    at = links[at]
        last = state
    return moves


def _packed(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All moves in one row of slots: each slot's state and next state, and where a new phrase starts.

    A state is named by its place: its move for a code is ``code`` slots further on, if that slot
    is the state's own.  Nearly all states have one move, so they fill the gaps between the
    others, and the table grows with the sample and not with the number of letters.
    """
    owner, places, taken, free = [False] * width, [0] * len(moves), set(), width
    for state in sorted(range(len(moves)), key=lambda k: -len(moves[k])):
        codes = sorted(moves[state]) or [0]
        while free < len(owner) and owner[free]:
            free += 1
        slot, end = free, min(free + _TRIES, len(owner))
        while slot < end and (slot - codes[0] in taken or any(owner[k] for c in codes if (k := slot - codes[0] + c) < len(owner))):
            slot += 1
        if slot == end:
            slot = len(owner)
        while slot - codes[0] in taken:
            slot += 1
        place = places[state] = slot - codes[0]
        taken.add(place)
        owner.extend([False] * (place + codes[-1] + 1 - len(owner)))
        for code in moves[state]:
            owner[place + code] = True
    owners, after = np.full(max(places) + width, -1, dtype=np.int32), np.zeros(max(places) + width, dtype=np.int32)
    for place, own in zip(places, moves):
        for code, other in own.items():
            owners[place + code], after[place + code] = place, places[other]
    start = np.full(width, places[0], dtype=np.int32)
    start[list(moves[0])] = [places[other] for other in moves[0].values()]
    return owners, after, start


@held_table
def _parser(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, ...]:
    """Code of every character, all languages' slots in one row, and each language's starts and cost of a phrase."""
    letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
    width = len(letters) + _FIRST
    kinds = np.full(0x110000, _GAP, dtype=np.min_scalar_type(width))
    kinds[[k for k in range(0x110000) if chr(k).isalpha()]] = _UNKNOWN
    for code, letter in enumerate(letters, _FIRST):
        kinds[[ord(letter), *(ord(c) for c in [letter.upper()] if len(c) == 1)]] = code
    owners, afters, starts, costs, size = [], [], [], [], 0
    for _, text in samples:
        codes = _squeezed(kinds[np.frombuffer(text.encode("utf-32-le"), "<u4")], np.zeros(0, np.int64))[0]
        owner, after, start = _packed(_automaton(codes.tolist()), width)
        owners.append(np.where(owner < 0, -1, owner + size).astype(np.int32))
        afters.append(after + np.int32(size))
        starts.append((start + size) | _PHRASE)
        starts[-1][_END] &= _PHRASE - 1
        costs.append(np.log(len(codes) + 1) + np.log(width))
        size += len(owner)
    return kinds, np.concatenate(owners), np.concatenate(afters), np.array(starts, dtype=np.int32), np.array(costs)


def _squeezed(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One gap for each run of gaps, and the offsets moved accordingly."""
    keep = codes != _GAP
    keep[1:] |= keep[:-1] & (codes[1:] == _GAP)
    keep[:1] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], before[offsets]


def _phrases(samples: tuple[tuple[str, str], ...], column: pa.Array):
    """What each text's phrases cost in each language, a row per language, and its number of letters."""
    kinds, owners, afters, starts, costs = _parser(samples)
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[own]
        codes, own = _squeezed(kinds[np.frombuffer(part.tobytes().decode().encode("utf-32-le"), "<u4")], chars)
        letters = np.diff(np.concatenate([[0], np.cumsum(codes >= _UNKNOWN)])[own])
        counts = np.diff(own)
        rows = -(-counts // _STRETCH)
        first = np.concatenate([[0], np.cumsum(rows)])
        grid = np.zeros(first[-1] * _STRETCH, dtype=codes.dtype)
        grid[np.arange(len(codes)) + np.repeat(first[:-1] * _STRETCH - own[:-1], counts)] = codes
        grid = np.ascontiguousarray(grid.reshape(-1, _STRETCH).T)
        state = np.repeat(starts[:, :1], first[-1], axis=1)
        phrases = np.ones_like(state)
        for step in grid:
            slot = state + step
            state = np.where(owners.take(slot) == state, afters.take(slot), starts.take(step, axis=1))
            phrases += state >> 30
            state &= _PHRASE - 1
        sums = np.concatenate([np.zeros((len(costs), 1), np.int64), np.cumsum(phrases, axis=1, dtype=np.int64)], axis=1)
        yield np.diff(sums[:, first], axis=1) * costs[:, None], letters


def predict_language(text: Column, samples: dict[str, str]) -> Column:
    """``lang`` and ``score`` of each text.

    The score is the share of its phrases' cost that the language saves against the next
    best, from 0 to 1.  A null text, a text without letters and any text when
    there is no sample is ``und`` with score 0.  Equal languages: the first by name.
    """
    spark = SparkSession.getActiveSession()
    small_batches(spark)
    shared = spark.sparkContext.broadcast(tuple(sorted(samples.items())))

    def predict(column: pa.Array) -> pa.Array:
        langs, found = [name for name, _ in shared.value], []
        if not langs:
            found = [{"lang": "und", "score": 0.0}] * len(column)
        for phrases, letters in _phrases(shared.value, column) if langs else ():
            best = phrases.argmin(axis=0)
            least = np.sort(phrases, axis=0)[:2]
            score = 1 - least[0] / np.maximum(least[-1], 1) if len(langs) > 1 else np.ones(len(best))
            found += [{"lang": langs[b], "score": s} if n else {"lang": "und", "score": 0.0}
                      for b, s, n in zip(best.tolist(), score.tolist(), letters.tolist())]
        release()
        return pa.array(found, type=pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(predict, "struct<lang: string, score: double>")(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from all training; rows without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a recognisable language; a missing ``lang`` is filled in.

    A text without any letter of the sampled languages is in none of them.
    """
    samples = language_samples(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    letters = {c for text in samples.values() for c in text + text.lower() + text.upper() if c.isalpha()}
    known = docs.where(F.col("text").rlike(f"[{''.join(sorted(letters))}]" if letters else "(?!)"))
    found = known.select(F.struct("*").alias("row"), predict_language(F.col("text"), samples).alias("found")).where("found.lang != 'und'")
    return found.select(*[F.coalesce(F.col("row.lang"), F.col("found.lang")).alias("lang") if name == "lang"
                          else F.col("row")[name].alias(name) for name in docs.columns])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every stored document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = held_out(F.col("doc_id"), 4, 2)
    found = predict_language(F.col("text"), language_samples(docs.where(~out)))
    return docs.select("doc_id", out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
