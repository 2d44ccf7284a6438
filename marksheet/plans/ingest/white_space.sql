-- The 29 white space characters, by code point.
array_to_string(
    list_transform(
        [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
         8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288],
        lambda code: chr(code)
    ),
    ''
)
