SELECT unnest([5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107]) AS module_id
