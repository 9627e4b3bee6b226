"""Fitting, validating, saving and applying the fare and trend models."""
