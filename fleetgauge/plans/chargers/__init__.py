"""Jobs for public charging outlets, sourced from two overlapping exports."""
