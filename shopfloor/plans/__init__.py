"""Analyses of the three business areas, as DataFrame-to-DataFrame functions."""
