"""Reference pandas and NumPy implementations of the feature matrices and ridge regression."""

import numpy as np
import pandas as pd

from flatmart.modeling.features import PRICE_FEATURES

NUMERIC_FEATURES = list(PRICE_FEATURES.numbers)


def load_train_test_sets(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the training and test sets, indexed by `row_id`."""
    paths = (f"{data_dir}/model_{split}.parquet" for split in ("train", "test"))
    return tuple(
        pd.read_parquet(path).set_index("row_id").sort_index() for path in paths
    )


def one_hot_encode(
    train_values: pd.Series, values: pd.Series, unseen_slot: bool
) -> np.ndarray:
    counts = train_values.value_counts()
    categories = sorted(counts.index, key=lambda value: (-counts[value], value))
    encoded = np.column_stack([values == value for value in categories])
    return (
        np.column_stack([encoded, ~encoded.any(axis=1)]) if unseen_slot else encoded
    ).astype(float)


def one_hot_encode_categories(
    train_df: pd.DataFrame, df: pd.DataFrame, unseen_slot: bool
) -> np.ndarray:
    columns = PRICE_FEATURES.categories
    return np.hstack(
        [one_hot_encode(train_df[name], df[name], unseen_slot) for name in columns]
    )


def build_regression_features(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    return np.hstack(
        [
            df[NUMERIC_FEATURES].astype(float),
            one_hot_encode_categories(train_df, df, unseen_slot=True),
        ]
    )


def scale_by_std(matrix: np.ndarray, std_devs: np.ndarray) -> np.ndarray:
    return np.divide(matrix, std_devs, out=np.zeros_like(matrix), where=std_devs > 0)


def build_standardized_features(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    def assemble(input_df: pd.DataFrame) -> np.ndarray:
        numeric_df = input_df[NUMERIC_FEATURES].drop(columns="lease_commence_date")
        return np.hstack(
            [
                one_hot_encode_categories(train_df, input_df, unseen_slot=False),
                numeric_df,
            ]
        )

    return scale_by_std(
        assemble(df) - assemble(train_df).mean(axis=0),
        assemble(train_df).std(axis=0, ddof=1),
    )


def predict_ridge(
    train_df: pd.DataFrame, df: pd.DataFrame, reg_param: float = 0.05
) -> np.ndarray:
    """Fit closed-form ridge regression on `train_df` and predict prices for `df`.

    Minimizes MSE + reg_param / std(price) * sum((weight * std(feature)) ** 2).
    """
    train_df = train_df.dropna()
    features = build_regression_features(train_df, train_df)
    prices = train_df.resale_price.to_numpy()

    def standardize(matrix: np.ndarray) -> np.ndarray:
        return scale_by_std(matrix - features.mean(axis=0), features.std(axis=0))

    x = standardize(features)
    penalty = reg_param / prices.std() * np.eye(x.shape[1])
    weights = np.linalg.solve(
        x.T @ x / len(x) + penalty, x.T @ (prices - prices.mean()) / len(x)
    )
    return (
        prices.mean() + standardize(build_regression_features(train_df, df)) @ weights
    )


def compute_metrics(prices, predictions) -> dict[str, float]:
    prices, errors = np.asarray(prices), np.asarray(prices) - np.asarray(predictions)
    mse = np.mean(errors**2)
    return {
        "rmse": np.sqrt(mse),
        "mse": mse,
        "mae": np.mean(np.abs(errors)),
        "r2": 1 - mse / prices.var(),
        "mape": 100 * np.mean(np.abs(errors[prices != 0] / prices[prices != 0])),
        "count": len(prices),
    }
