"""Micro-batch writers, triggers, checkpoints and progress reporting."""
