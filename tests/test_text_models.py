"""Text models against their limits on held-out texts."""

from collections import Counter
from samovar.plans import text_models as plans
from samovar.sources.tables import read_table


def test_mood_of_held_out_texts(spark, data_dir):
    got = plans.sentiment_classifier(spark, data_dir).collect()
    _, train, test = plans.train_mood_model(spark, data_dir)
    labels = Counter(r.sentiment for r in train.collect())
    usual = labels.most_common(1)[0][0]
    right = sum(r.sentiment == r.prediction for r in got) / len(got)
    assert right >= 0.75 and right > sum(r.sentiment == usual for r in got) / len(got)
    assert sorted(r.text_id for r in got) == sorted(r.text_id for r in test.collect())


def test_names_in_held_out_texts(spark, data_dir):
    got = plans.name_recognizer(spark, data_dir).collect()
    ids = {r.text_id for r in got}
    known = {n.lower() for r in read_table(spark, data_dir, "name_labels").collect() if r.text_id not in ids for n in r.names}
    both = named = found = new = new_found = 0
    for r in got:
        want, have = Counter(n.lower() for n in r.names), Counter(r.found)
        both += (want & have).total()
        named, found = named + want.total(), found + have.total()
        new += sum(n for name, n in want.items() if name not in known)
        new_found += sum(n for name, n in (want & have).items() if name not in known)
    print(both, named, found, new, new_found)
    assert 2 * both / (named + found) >= 0.7
    assert new_found >= new / 2
