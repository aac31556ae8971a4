"""Small synthetic versions of every input table, populated with edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodmill.config import CLASSES

SENTIMENT_WORDS = {
    "negative": "crashes froze bugs slow ads not working never".split(),
    "neutral": "okay average features perhaps".split(),
    "positive": "good great loved nice likes".split(),
}
FILLER_WORDS = "the app apps is keeps updates phones leaves axes does as".split()
RATINGS_BY_LABEL = {"negative": (1, 2), "neutral": (3,), "positive": (4, 5)}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n  \x1c",
    "NA",
    "null",
    "nan",
    "👍👍 5/5",
    "　good\u0085",
    "Good!",
    "İyi Keeps déjà vu",
    'say "good", \\ or\r\nbad\rnow\n',
    "a < b and c > d <> http www. xhttp://x.y good <b\n>ads</b> < open",
    "Don't work",
    "good bugs " * 400,
]
WORD_LISTS = {
    "stop_words": [
        *(
            {"word": word, "lang": "english"}
            for word in "the is not no don t a do the again".split()
        ),
        {"word": None, "lang": "english"},
        {"word": "good", "lang": "English"},
        {"word": "slow", "lang": None},
    ],
    "lexicon": [
        *(
            {"lemma": lemma, "pos": "v"}
            for lemma in "crash freeze work love like keep leave ax axe do".split()
        ),
        *(
            {"lemma": lemma, "pos": "n"}
            for lemma in "app app bug ad phone leaf a doe feature issue".split()
        ),
        {"lemma": "update", "pos": "a"},
        {"lemma": "", "pos": "n"},
        {"lemma": None, "pos": "v"},
        {"lemma": "perhap", "pos": None},
    ],
    "irregular_forms": [
        {"surface": "froze", "pos": "v", "lemma": "freeze"},
        {"surface": "froze", "pos": "v", "lemma": "fr"},
        {"surface": "features", "pos": "n", "lemma": "unlisted"},
        {"surface": "phones", "pos": "n", "lemma": None},
        {"surface": None, "pos": "n", "lemma": "app"},
    ],
}


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def sample_label() -> str:
        return rng.choices(CLASSES, (3, 1.5, 5))[0]

    def make_text(label: str) -> str:
        return " ".join(
            rng.choices(
                SENTIMENT_WORDS[label] * 2
                + FILLER_WORDS
                + SENTIMENT_WORDS[sample_label()],
                k=rng.randint(1, 9),
            )
        )

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def make_timestamp():
        return maybe_replace(
            datetime(2023, 12, 31, tzinfo=UTC) + timedelta(hours=rng.randint(0, 50)),
            None,
        )

    def make_vector(size: int, mean: float = 0):
        values = [round(rng.gauss(mean, 1) * 4) / 4 for _ in range(size)]
        invalid_vectors = [
            [invalid, *values[1:]] for invalid in (None, math.nan, math.inf, -math.inf)
        ]
        return maybe_replace(
            maybe_replace(values, [0.0] * size), None, values[1:], *invalid_vectors
        )

    def make_review(row_id: int, content, label: str) -> tuple:
        score = maybe_replace(rng.choice(RATINGS_BY_LABEL[label]), None, 0, 6)
        keys = maybe_replace(f"r{rng.randint(0, 200)}", None), maybe_replace(
            rng.randint(1, 3), None
        )
        return row_id, *keys, "someone", content, score, 0, "1.0", make_timestamp()

    def make_log_entry(entry_id: int) -> tuple:
        classifier = rng.choice(
            [("BoW", "A"), ("TF-IDF", "A"), ("bow", "B"), ("Word2Vec", "C")]
        )
        split = (
            "train"
            if entry_id < 3
            else rng.choice(["train", "validation", "test", "test", None])
        )
        classes = CLASSES[::2] if classifier[1] == "C" else CLASSES
        label_and_prediction = (
            maybe_replace(rng.choice(classes), None, "Positive"),
            maybe_replace(rng.choice(CLASSES[::2]), "error"),
        )
        probs = {
            label: maybe_replace(round(rng.random(), 1), None, math.nan, 1.5, -0.0)
            for label in CLASSES
        }
        classifier_key = ("BoW", "only trained") if entry_id < 3 else classifier
        return (
            entry_id,
            entry_id // 2,
            *classifier_key,
            split,
            *label_and_prediction,
            maybe_replace(probs, None),
            make_timestamp(),
        )

    labels = [sample_label() for _ in range(220)]
    contents = [*map(make_text, labels), *EDGE_CASE_TEXTS, *["good"] * 110]
    csv_lines = [
        "review_id,app_id,content,score,posted_at",
        "",
        'r,1,"say ""good"", then\nbugs",5.0,t',
        'r,1,good ads," 4 ",t',
        'r,1,un"quoted,5,t',
        'r,1,"closed" late,5,t',
        'r,1,"open,5,t',
        "r,1,one,too,5,t",
        "r,1, ,3,t",
        'r,1,"",five,t',
        "r,1,slow ads,4.5,t",
        ",,NA,1,",
        *(
            f"r,1,{make_text(label)},{rng.choice(RATINGS_BY_LABEL[label])},t"
            for label in labels[:30]
        ),
    ]
    encoded_reviews = [
        (i, maybe_replace(label, None, "mixed"), make_vector(32, CLASSES.index(label)))
        for i, label in enumerate(labels)
    ]
    log_entries = [make_log_entry(i) for i in range(500)]
    words = [
        *"crash freeze bug slow good great love app a Good okay good nice not".split(),
        "",
        None,
        "two words",
    ]

    int64 = pa.int64()
    int32 = pa.int32()
    string = pa.string()
    float_array = pa.list_(pa.float32())
    timestamp = pa.timestamp("us", "UTC")
    probs_struct = pa.struct(dict.fromkeys(CLASSES, pa.float64()))

    def write_shuffled_table(
        name: str, rows: list[tuple], **column_types: pa.DataType
    ) -> None:
        table = pa.table(
            [list(column) for column in zip(*rows)], pa.schema(column_types).names
        ).cast(pa.schema(column_types))
        pq.write_table(
            table.take(rng.sample(range(len(rows)), len(rows))),
            output_dir / f"{name}.parquet",
        )

    write_shuffled_table(
        "reviews",
        [
            make_review(3 * i - 20, content, (labels * 2)[i])
            for i, content in enumerate(contents)
        ],
        row_id=int64,
        review_id=string,
        app_id=int64,
        user_name=string,
        content=string,
        score=int32,
        thumbs_up=int32,
        app_version=string,
        posted_at=timestamp,
    )
    write_shuffled_table(
        "review_lines",
        [(i, "a.csv", line) for i, line in enumerate(csv_lines * 2)],
        line_id=int64,
        file_name=string,
        raw_line=string,
    )
    write_shuffled_table(
        "labelled_issues",
        [
            (
                i,
                maybe_replace(1, 2, None),
                content,
                maybe_replace((labels * 2)[i], None, " neutral"),
                make_timestamp(),
            )
            for i, content in enumerate(contents)
        ],
        issue_id=int64,
        app_id=int64,
        text=string,
        label=string,
        opened_at=timestamp,
    )
    write_shuffled_table(
        "encoded_reviews",
        encoded_reviews + encoded_reviews[:1] * 100,
        vec_id=int64,
        label=string,
        embedding=float_array,
    )
    write_shuffled_table(
        "prediction_log",
        log_entries + log_entries[::7],
        entry_id=int64,
        case_id=int64,
        vectorizer=string,
        model=string,
        split=string,
        label=string,
        predicted=string,
        probs=probs_struct,
        logged_at=timestamp,
    )
    write_shuffled_table(
        "word_vectors",
        [(1 + i * 40_000, word, make_vector(300)) for i, word in enumerate(words)],
        word_rank=int64,
        word=string,
        embedding=float_array,
    )
    write_shuffled_table(
        "documents", list(enumerate(EDGE_CASE_TEXTS)), doc_id=int64, text=string
    )
    write_shuffled_table(
        "pages",
        [(0, "<p>Apps keep <b>crashing</b></p><script>var ads</script>"), (1, None)],
        page_id=int64,
        html=string,
    )
    file_names = (
        "stopwords/english",
        "stopwords/README",
        "dictionary/index.noun",
        "dictionary/noun.exc",
    )
    lines = (
        "",
        "null\r",
        "mice\tmouse mus",
        " ad n 1 0 1 0 7",
        "Été n 1 0 1 0 7",
        "go v 1 0 1 0 7",
    )
    write_shuffled_table(
        "word_list_lines",
        [(i, *pair) for i, pair in enumerate(product(file_names, lines * 2))],
        line_id=int64,
        file_name=string,
        raw_line=string,
    )
    for name, rows in WORD_LISTS.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
