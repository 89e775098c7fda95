"""Measure the letter's effect by comparing the treatment and control groups."""
