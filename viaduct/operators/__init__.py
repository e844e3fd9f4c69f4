"""DataFrame operators: conversion, ids, grouping and ranking, joins, constraints, audit."""
