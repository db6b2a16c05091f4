"""Rating prediction models, their trainers, and model persistence."""

from tasteloom.models.als import Als
from tasteloom.models.base import Model, Trainer
from tasteloom.models.baselines import BiasModel, ItemMeans, fit_biases, fit_item_means
from tasteloom.models.factors import FactorModel
from tasteloom.models.store import load_model, save_model
from tasteloom.models.tuning import GridSearch, als_grid

__all__ = [
    "Als",
    "BiasModel",
    "FactorModel",
    "GridSearch",
    "ItemMeans",
    "Model",
    "Trainer",
    "als_grid",
    "fit_biases",
    "fit_item_means",
    "load_model",
    "save_model",
]
