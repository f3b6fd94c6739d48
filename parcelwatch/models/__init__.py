"""Predictive models that let staff act before a detector fires."""
