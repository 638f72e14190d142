"""Bidding models: conversion prediction, click forecasts, invalid traffic and budget allocation."""
