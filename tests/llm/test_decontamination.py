import itertools
import random

import numpy as np
import pyarrow as pa

from fraudsieve.llm import decontamination, templates
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

# Synthetic benchmark question. Every window contains a slot, so only template matching can detect a modified copy.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and meets {b} near the old bridge. If {c} then walks "
    "{y} {unit} more and {d} walks back home, how far is {c} from the bridge?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", c="Tom", d="Ann", x=12, y=3, unit="km"
)
PLAIN = made_up.generate_text(1, 40, "south")
SUMS = "12 + 35 = 47 and 8 * 9 = 72 so 47 + 72 = 119 and 119 - 19 = 100"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PLAIN),
    (3, SUMS),
    (4, "Yes it is"),
    (5, None),
    (None, made_up.generate_text(2, 9)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def surround_with_filler(seed, passage):
    return f"{made_up.generate_text(100 + seed, 30)} {passage}\n{made_up.generate_text(200 + seed, 30)}"


def test_detects_items_verbatim_and_with_substituted_values(spark):
    modified_question = QUESTION_TEMPLATE.format(
        a="Maria", b="Björn", c="Maria", d="Björn", x="1,250.5", y="seven", unit="miles"
    )
    cases = {
        "verbatim": (ORIGINAL_QUESTION, 1),
        "other values": (modified_question, 1),
        "lower case with other numbers": (
            ORIGINAL_QUESTION.lower().replace("12", "99"),
            1,
        ),
        "twice with different values": (f"{modified_question} {ORIGINAL_QUESTION}", 1),
        "capitals and punctuation": (PLAIN.upper().replace(" ", ",\n"), 2),
        "title case": (PLAIN.title(), 2),
        "a word changed": (made_up.apply_random_edits(PLAIN, 3, 2), 2),
        "thirteen words": (" ".join(PLAIN.split()[5:18]), 2),
        "the same sums": (SUMS, 3),
        "one name mistyped": (ORIGINAL_QUESTION.replace("Tom", "Tim", 1), 1),
        "twelve words": (" ".join(PLAIN.split()[5:17]), None),
        "inconsistent names": (
            QUESTION_TEMPLATE.format(
                a="Bob", b="Sue", c="Joe", d="Kim", x=1, y=2, unit="m"
            ),
            None,
        ),
        "merged names": (
            QUESTION_TEMPLATE.format(
                a="Bob", b="Bob", c="Bob", d="Bob", x=5, y=5, unit="m"
            ),
            None,
        ),
        "other sums": ("1 + 2 = 3 and 4 * 5 = 20 so 3 + 20 = 23 and 23 - 6 = 17", 3),
        "unrelated sums": (
            "1 + 2 = 3 and 4 * 5 = 20 so 7 + 8 = 15 and 30 - 6 = 24",
            None,
        ),
        "part of other sums": ("1 + 2 = 3 and 4 * 5 = 20 so 3 + 20 = 23 and 23", None),
        "a short item": ("Yes it is", 4),
        "part of a short item": ("Yes it was", None),
        "too little left of a short item": ("Maybe it is", None),
    }
    rows = [
        (seed, surround_with_filler(seed, passage))
        for seed, (passage, _) in enumerate(cases.values())
    ]
    docs_df = made_up.create_documents_df(spark, rows)
    leaks = {
        row.doc_id: row
        for row in decontamination.find_leaks(
            docs_df, create_benchmark_df(spark)
        ).collect()
    }
    actual = {
        name: leaks[seed].item_id if seed in leaks else None
        for seed, name in enumerate(cases)
    }
    assert actual == {name: item_id for name, (_, item_id) in cases.items()}
    assert [tuple(leaks[seed])[2:] for seed in (0, 1)] == [(33, 33, 0), (33, 33, 9)]


def test_detects_slot_heavy_items_with_substituted_values(spark):
    # Synthetic benchmark items. The second contains only slots, so any sequence of numbers fits its template.
    format_question = "{} has {} {u}, {} has {} {u} and {} has {} {u}. How many {u} do they have?".format
    items = [
        (1, format_question("Tom", 12, "Ann", 15, "Bob", 9, u="kg")),
        (2, "2 3 5 7 11 13 17 19 23"),
    ]
    passages = [
        format_question("Maria", 7, "Omar", 31, "Li", 4, u="kg"),
        format_question("Maria", 7, "Maria", 7, "Maria", 7, u="kg"),
        "10 20 30 40 50 60 70 80 90",
        items[1][1],
    ]
    docs_df = made_up.create_documents_df(
        spark,
        [
            (seed, surround_with_filler(seed, passage))
            for seed, passage in enumerate(passages)
        ],
    )
    leaks = decontamination.find_leaks(
        docs_df, create_benchmark_df(spark, items)
    ).collect()
    assert made_up.to_sorted_tuples(leaks) == [(0, 1, 19, 19, 6), (3, 2, 9, 9, 0)]


def test_short_items_require_full_match_and_min_item_tokens(spark):
    items_df = create_benchmark_df(
        spark, [(1, "What is the capital of Burkina Faso?"), (2, "Yes")]
    )
    passages = [
        "what is the capital of Burkina Faso",
        "What is the capital of New Zealand?",
        "the capital of",
        "yes",
    ]
    docs_df = made_up.create_documents_df(
        spark,
        [
            (seed, surround_with_filler(seed, passage))
            for seed, passage in enumerate(passages)
        ],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, items_df, decontamination.TemplateMatchConfig(min_item_tokens=2)
    )
    assert made_up.to_sorted_tuples(leaks_df.collect()) == [
        (0, 1, 7, 7, 0),
        (1, 1, 7, 7, 2),
    ]


def test_numeric_document_does_not_match_unrelated_numeric_items(spark):
    rng = random.Random(0)
    numeric_text, *items = (
        " ".join(map(str, rng.sample(range(10**6), size)))
        for size in [5000] + [30] * 200
    )
    texts_df = made_up.create_documents_df(spark, [(1, numeric_text)]).selectExpr(
        "doc_id AS doc", "0 AS check", "doc_id AS id", "text"
    )
    matches_df = decontamination._match_windows(
        texts_df,
        create_benchmark_df(spark, enumerate(items)),
        decontamination.TemplateMatchConfig(),
    )
    assert matches_df.isEmpty()


def brute_force_match(doc: str, item: str) -> tuple[int, int, int]:
    """Align the item with the document at every offset and compare each window at each masking level."""
    tokens = templates.Tokenizer().tokens(pa.array([doc, item]))
    doc_tokens, item_tokens = (
        list(zip(tokens.values[a:b], tokens.kinds[a:b]))
        for a, b in itertools.pairwise(tokens.bounds)
    )
    width = min(len(item_tokens), 8)
    covered = set()
    changed = set()

    def summarize_windows(windows):
        slots = {slot for _, window_slots, *_ in windows for slot in window_slots}
        value_pairs = {slot[1:] for slot in slots}
        substitutions = {slot for slot in slots if slot[1] != slot[2]}
        conflicts = len(value_pairs) - min(
            len({item_value for item_value, _ in value_pairs}),
            len({doc_value for _, doc_value in value_pairs}),
        )
        return (
            {pos for positions, *_ in windows for pos in positions},
            substitutions,
            conflicts <= 0.2 * len(substitutions),
        )

    for offset in range(-len(item_tokens), len(doc_tokens)):
        windows = []
        starts = range(
            max(-offset, 0), min(len(item_tokens), len(doc_tokens) - offset) - width + 1
        )
        for start, max_masked_kind in itertools.product(
            starts, (templates.WORD, templates.UNIT, templates.NAME)
        ):
            window_pair = item_window, doc_window = (
                item_tokens[start : start + width],
                doc_tokens[start + offset : start + offset + width],
            )
            masked = [
                [
                    kind if 0 < kind <= max_masked_kind else value
                    for value, kind in window
                ]
                for window in window_pair
            ]
            if masked[0] == masked[1]:
                window_slots = [
                    (start + i, item_window[i][0], doc_window[i][0])
                    for i in range(width)
                    if 0 < item_window[i][1] <= max_masked_kind
                ]
                repeat_patterns = [
                    [[value for value, _ in window].index(value) for value, _ in window]
                    for window in window_pair
                ]
                has_distinctive_pattern = (
                    repeat_patterns[0] == repeat_patterns[1]
                    and len({slot[1] for slot in window_slots}) < width
                )
                windows.append(
                    (
                        range(start, start + width),
                        window_slots,
                        not window_slots or width - len(window_slots) >= 4,
                        has_distinctive_pattern,
                    )
                )
        anchored_windows, (positions, substitutions, is_consistent) = [
            window for window in windows if window[2]
        ], summarize_windows(windows)
        is_full_match = (
            len(positions)
            == len(item_tokens)
            >= 4 + len({slot[1] for slot in substitutions})
        )
        if not (
            is_consistent
            and (
                anchored_windows
                or is_full_match
                and any(window[3] for window in windows)
            )
        ):
            positions, substitutions, is_consistent = summarize_windows(
                anchored_windows
            )
            if not is_consistent:
                positions, substitutions, _ = summarize_windows(
                    [window for window in windows if not window[1]]
                )
        covered = covered | positions
        changed = changed | {slot[0] for slot in substitutions}
    return len(covered), len(item_tokens), len(changed)


def test_random_items_with_substituted_values_match_brute_force(spark):
    rng = random.Random(1)
    names = ["Ann", "Bob", "Kim", "Omar", "Li", "Sue"]

    def resample_value(token: str) -> str:
        return (
            str(rng.randrange(12))
            if token.isdigit()
            else rng.choice(names) if token in names else token
        )

    def make_variant(item: str) -> str:
        substitutions = {word: resample_value(word) for word in item.split()}
        words = [
            resample_value(word) if rng.random() < 0.05 else substitutions[word]
            for word in item.split()
        ]
        return " ".join(words[rng.choice([0, 0, 0, 3]) :])

    def make_item(size: int, slot_fraction: float) -> str:
        words = made_up.words(size, size)
        return " ".join(
            (
                resample_value(rng.choice(["0", "0", "Ann"]))
                if rng.random() < slot_fraction
                else word
            )
            for word in words
        )

    items = list(
        itertools.starmap(
            make_item, itertools.product([3, 6, 9, 14, 22], [0.2, 0.6, 1])
        )
    )
    docs = [
        f"{made_up.generate_text(7, 3)} {text} {resample_value('0')}"
        for item in items
        for text in (item, make_variant(item), make_variant(item))
    ]
    pairs = (
        (d, i, *brute_force_match(doc, item))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    )
    expected = [pair for pair in pairs if pair[2] >= min(pair[3], 13)]
    leaks_df = decontamination.find_leaks(
        made_up.create_documents_df(spark, enumerate(docs)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert (
        sorted(leaks_df.collect()) == expected
        and sum(pair[4] > 0 for pair in expected) > 5
    )


def test_contamination_is_evaluated_per_row(spark):
    long_text = f"{made_up.generate_text(3, 80_000)} {ORIGINAL_QUESTION}"
    contaminated_rows = [
        (1, PLAIN),
        (1, PLAIN),
        (None, ORIGINAL_QUESTION),
        (7, long_text),
        (8, BENCHMARK_ITEMS[-1][1]),
    ]
    halves = " ".join(PLAIN.split()[:7]), " ".join(PLAIN.split()[7:14])
    clean_rows = [
        (1, "same id"),
        (None, "no id"),
        (2, halves[0]),
        (3, halves[1]),
        *enumerate(made_up.EDGE_CASE_TEXTS, 20),
    ]
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, contaminated_rows + clean_rows, 1),
        "contaminated",
        "id",
        "item",
    )
    marked_rows = decontamination.mark_contaminated(
        docs_df, create_benchmark_df(spark)
    ).collect()
    assert made_up.to_sorted_tuples(
        row[:2] for row in marked_rows if row.contaminated
    ) == made_up.to_sorted_tuples(contaminated_rows)
    assert sorted(row.item_ids for row in marked_rows if row.item_ids) == [
        [1],
        [1],
        [2],
        [2],
    ]
    retained_rows = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark)
    ).collect()
    assert made_up.to_sorted_tuples(retained_rows) == made_up.to_sorted_tuples(
        (*row, *docs_df.columns[2:]) for row in clean_rows
    )


def test_tokenizer_assigns_token_kinds():
    tokens = templates.Tokenizer().tokens(
        pa.array(["Ann paid $3.50 for TWO kg of m, 5km away. 5", "km 日本"])
    )
    word = templates.WORD
    number = templates.NUMBER
    unit = templates.UNIT
    name = templates.NAME
    first_text_kinds = [
        name,
        word,
        unit,
        number,
        word,
        number,
        unit,
        word,
        word,
        number,
        unit,
        word,
        number,
    ]
    assert tokens.kinds.tolist() == [
        *first_text_kinds,
        word,
        word,
        word,
    ] and tokens.bounds.tolist() == [0, 13, 16]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    bloom_filter = decontamination.WindowBloomFilter.of(
        create_local_df(spark, zip(hashes[:1000].tolist()), "template long")
    )
    hit_indices = bloom_filter.passing(hashes.view(np.uint64))
    assert hit_indices[:1000].tolist() == list(range(1000)) and len(hit_indices) < 1100


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.mark_contaminated(
        made_up.create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            made_up.create_documents_df(spark, [(1, PLAIN)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
