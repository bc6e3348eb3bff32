"""Reasons for closing and card-type models against plain numpy, and on few accounts."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from shoplens.plans import churn, retention


@pytest.fixture(scope="module")
def table(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "accounts.parquet"))


def _folder(accounts: pd.DataFrame) -> str:
    folder = tempfile.mkdtemp(prefix="accounts-")
    accounts.to_parquet(os.path.join(folder, "accounts.parquet"), index=False)
    return folder


def test_reasons_match_numpy_whichever_level_is_left_out(spark, table):
    # No gold card occurs, so that level has no feature.
    table = table[table["card_type"] != "gold"]
    got = retention.closure_risk_reasons(spark, _folder(table)).toPandas()
    known = table.dropna(subset=churn.PREDICTORS).reset_index(drop=True)
    columns = {c: known[[c]].astype(float) for c in churn.NUMERIC_PREDICTORS}
    columns |= {c: pd.get_dummies(known[c], dtype=float).iloc[:, :-1] for c in churn.FACTOR_LEVELS}
    x = np.hstack(list(columns.values()))
    closed = (known["customer_status"] == "closed_account").to_numpy()
    groups = x[~closed], x[closed]
    covariance = sum(np.cov(g, rowvar=False) * (len(g) - 1) for g in groups) / (len(x) - 2)
    means = [g.mean(axis=0) for g in groups]
    weights = np.linalg.solve(covariance, means[1] - means[0])
    odds = np.log(len(groups[1]) / len(groups[0])) + (x - (means[0] + means[1]) / 2) @ weights
    owner = np.repeat(list(columns), [c.shape[1] for c in columns.values()])
    share = pd.DataFrame({p: ((x - x.mean(axis=0)) * weights)[:, owner == p].sum(axis=1) for p in columns})
    expected = {}
    for i in np.flatnonzero(~closed):
        best = sorted((-v, p) for p, v in share.loc[i].items() if v > 0)[:3]
        for rank, (value, predictor) in enumerate(best, 1):
            expected[known["customer_id"][i], rank] = predictor, -value, 1 / (1 + np.exp(-odds[i]))
    assert {(r.customer_id, r["rank"]) for _, r in got.iterrows()} == set(expected)
    for r in got.itertuples(index=False):
        predictor, value, chance = expected[r.customer_id, r.rank]
        assert r.predictor == predictor
        assert (r.contribution, r.prob_closed) == pytest.approx((value, chance), rel=1e-6)


def test_own_model_learns_from_its_card_type_alone_and_few_accounts_do_no_harm(spark, table):
    train = {r.customer_id for r in churn.churn_split(spark, _folder(table)).where("split = 'train'").collect()}
    complete = table.dropna(subset=churn.PREDICTORS)
    learned = complete["customer_id"].isin(train)
    closed = complete["customer_status"] == "closed_account"
    silver, gold = complete["card_type"] == "silver", complete["card_type"] == "gold"
    # Two equal silver accounts of each status to learn from, and a single closed gold one.
    few = pd.concat([complete[silver & learned & s].head(1) for s in (closed, ~closed) for _ in range(2)])
    ids = complete["customer_id"][learned & silver].to_numpy()
    few = few.assign(customer_id=ids[:4])
    rows = pd.concat([complete[complete["card_type"] == "blue"], few, complete[silver & ~learned],
                      complete[gold & learned & closed].head(1), complete[gold & learned & ~closed], complete[gold & ~learned]])
    both = retention.card_type_churn_models(spark, _folder(rows)).toPandas().set_index("customer_id")
    assert set(both.index) == set(rows["customer_id"]) - train
    assert both["prob_own"].isna().equals(both["card_type"] == "gold")
    assert both["prob_common"].between(0, 1).all() and both["prob_own"].dropna().between(0, 1).all()
    blue = retention.card_type_churn_models(spark, _folder(rows[rows["card_type"] == "blue"])).toPandas().set_index("customer_id")
    assert np.allclose(blue["prob_own"], both["prob_own"][blue.index], atol=1e-6)
    assert np.allclose(blue["prob_own"], blue["prob_common"])
