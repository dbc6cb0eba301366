"""Rankcast: predict and evaluate the finishing order of motor races on Apache Spark."""
